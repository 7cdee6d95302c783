"""Readers for the page dump tables and for plain text files, and the text writer."""
