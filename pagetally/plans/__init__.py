"""End-to-end jobs. Each takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame.

``tables_dir`` is the folder holding the dump tables (``page_titles.parquet`` and so on).
Keyword parameters carry the job options (delimiter set, stop-word list, N, league);
their defaults are the usual run's settings.
"""
