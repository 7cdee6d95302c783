"""The corpus pipeline and the digests of whole tables, on a small table with odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pagetally.llm import queries


def prose(seed, words=120):
    pick = np.random.default_rng(seed)
    return " ".join(pick.choice(["the", "of", "and", "house", "river", "stone", "garden", "winter", "letter", "music"], words))


# Made-up documents: 2 is a copy of 1, 3 nearly one, 6 repeats a passage of 5; 7 to 9 have no letters.
SHARED = prose(50, 40)
ROWS = [(1, prose(1, 3000)), (2, prose(1, 3000).replace(" ", "  ")), (3, prose(1, 3000) + " end"), (4, prose(4, 5000)), (5, prose(5) + " " + SHARED),
        (6, SHARED + " " + prose(6)), (7, None), (8, ""), (9, "12 !? 34"), *[(20 + i, prose(20 + i)) for i in range(20)]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
        # Names that the stages use themselves.
        *[F.concat(F.lit("own "), F.col("doc_id").cast("string")).alias(c) for c in (
            "score", "rejected", "lang_pred", "text_digest", "own_id", "n_words", "n_removed", "row", "id")])
    docs.write.parquet(f"{root}/documents.parquet")
    return root


def test_stages_keep_all_columns_and_take_effect(spark, folder):
    docs, gone = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert all(r.score == r.own_id == r.n_words == r.row == f"own {r.doc_id}" for r in rows)
        gone.append({r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in rows})
        docs = kept
    assert gone == [{7, 8, 9}, {2}, {3}, set()]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert SHARED in texts[5] and SHARED not in texts[6] and prose(6) in texts[6]

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        packed.setdefault(r.doc_id, {})[r.piece] = np.frombuffer(r.ids, "<u4").tolist()
    assert {i: sum((x[k] for k in sorted(x)), []) for i, x in packed.items()} == {
        i: tokenizer.encode(text, add_special_tokens=False).ids + [1] for i, text in texts.items()}


@pytest.mark.parametrize("query, columns", [
    (queries.without_repeated_passages, ["doc_id", "n_words", "n_removed", "kept_sha256"]),
    (queries.packed_documents, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]),
    (queries.document_languages, ["doc_id", "held_out", "lang_pred", "score"]),
    (queries.document_pieces, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    (queries.near_duplicate_documents, ["doc_id", "fingerprint", "component_id"]),
    (queries.duplicate_documents, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
    (queries.document_token_files, ["doc_id", "start", "n_tokens", "ids_crc32"])])
def test_digests_of_whole_tables(spark, folder, query, columns):
    found = query(spark, folder)
    assert set(columns) <= set(found.columns)
    assert {r.doc_id for r in found.select("doc_id").collect()} == {i for i, _ in ROWS}
