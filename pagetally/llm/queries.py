"""The training-data operators applied to whole tables, as functions of ``(spark, folder)``.

The folder holds ``documents``, ``embeddings`` and ``pages`` as Parquet tables. Texts, ids and
payloads are reduced to digests here; the operators return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm import (exact, filter_audit, language, lexical, licenses, neighbours, packing, pieces, quality, simhash,
                           substrings, token_files, warc)
from pagetally.llm.common import WHITE, read_table
from pagetally.llm.tokens import tokenizer_path
from pagetally.session import scratch_path


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 20 words that occur earlier are taken out."""
    cut = substrings.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), window=20)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages as WARC archives, reads them back and reports each capture."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, revisit_bytes=0)
    captures = warc.assemble_captures(warc.read_archives(spark, path))
    original = F.regexp_extract("response.refers_to", r":(-?\d+)>$", 1)
    return captures.select(
        F.get(F.col("metadata.fields"), 0)["pageId"].cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "revisit", original.cast("long")).alias("refers_to"),
        "response.target_uri")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states or contains."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in as few sequences of 4096 tokens as possible."""
    packed = packing.pack(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), 4096, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, from which no language model learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by models trained outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = language.train(docs.where(~held_out()))
    return language.identify(docs, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and the text that they decode to, as digests."""
    coded = pieces.encode_pieces(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    found = exact.deduplicate(read_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, reads them back and reports each document's place."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item's words."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per language, in each order of the filters."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures of length, repetition and distance from its language."""
    docs = read_table(spark, folder, "documents")
    return quality.judge(docs, quality.learn_references(docs))
