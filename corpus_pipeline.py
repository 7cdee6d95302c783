"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before
it kept. ``run`` writes every stage's result to the shared scratch folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm import exact, language, packing, simhash, substrings
from pagetally.llm.common import read_table, stored
from pagetally.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that no language explains, such as those without any letter."""
    judged = language.identify(docs.select("text", F.struct("*").alias("row")), language.train(docs))
    return judged.where(~F.col("rejected")).select("row.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of equal texts."""
    return exact.without_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return simhash.without_near_copies(docs, shingle=4, distance=4)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of 20 words or more out of all documents but the first that has them.

    A document may end up without text; it stays as a row.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = substrings.remove_repeats(docs.select("doc_id", "text", F.struct("doc_id", *rest).alias("rest")), window=20)
    whole = cut.select("rest.*", "text", F.length("text").cast("long").alias("n_chars"))
    return whole.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 4096, end_id=1)


STAGES = [
    ("known_language", known_language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
