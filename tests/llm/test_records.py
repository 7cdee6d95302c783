"""Archives and nearest neighbours against plain single-machine versions."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetally.llm import neighbours, warc
from pagetally.llm.filters import build, may_contain
from pagetally.session import scratch_path


def test_archives_round_trip(spark):
    # Made-up pages; one payload looks like a record itself.
    pages = {1: "same", 2: None, 3: "same", 4: "x\r\n\r\nWARC/1.0\r\n\r\n", 5: "same", 6: "é" * 5000, 7: ""}
    path = scratch_path(spark, "test-warc")
    warc.write_archives(spark.createDataFrame([(i, f"http://a/{i}\r\nb", h) for i, h in pages.items()],
                                              "page_id long, url string, html string"), path, revisit_bytes=1)
    got = {}
    for r in warc.assemble_captures(warc.read_archives(spark, path)).collect():
        x = r.response
        got[int(dict(r.metadata[0].fields)["pageId"])] = x.type, x.refers_to, x.payload_bytes, x.payload_digest
        assert r.request.record_id
    for i, html in pages.items():
        data = (html or "").encode()
        kind = ("revisit", "<urn:response:5>") if i in (1, 3) else ("response", None)
        assert got[i] == (*kind, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert len(got) == len(pages)


def test_archives_keep_every_payload_of_a_repeated_id(spark):
    # Made-up pages: both payloads of page 1 occur again later, a third doesn't.
    pages = [(1, "u", "a"), (1, "u", "b"), (1, "u", "only here"), (2, "u", "a"), (3, "u", "b")]
    path = scratch_path(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).where("type in ('response', 'revisit')").collect()
    assert sorted((r.type, r.refers_to or "", bytes(r.payload).decode()) for r in got) == [
        ("response", "", "a"), ("response", "", "b"), ("response", "", "only here"),
        ("revisit", "<urn:response:2>", ""), ("revisit", "<urn:response:3>", "")]


def test_filter_knows_its_members():
    keys = np.unique(np.random.default_rng(3).integers(0, 2 ** 63, 50_000).astype(np.uint64))
    built = build(keys)
    assert may_contain(built, keys).all()
    assert may_contain(built, np.arange(50_000, dtype=np.uint64)).mean() < 0.01


def test_neighbours_recall_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(3000, 8)).astype(np.float32)
    points[100:160] = points[100]  # copies
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0]), (5004, [None] * 8)]
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + odd
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                        F.col("vec_id") % 50 == 0).collect()
    mine = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        mine.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(mine) == list(range(0, 3000, 50))
    assert mine[100] == list(range(101, 111)) and mine[150] == list(range(100, 110))
    exact = points.astype(np.float64)
    right = 0
    for i, found in mine.items():
        distance = np.sqrt(((exact - exact[i]) ** 2).sum(1))
        distance[i] = np.inf
        right += len(set(np.lexsort((np.arange(3000), distance))[:10].tolist()) & set(found))
    assert right >= 0.9 * 10 * len(mine)


def test_neighbours_of_double_vectors_in_small_bins(spark):
    random = np.random.default_rng(8)
    # Close together and far from the origin, where single precision and rounded squares would fail.
    points = 1000 + random.normal(size=(900, 4)) * 1e-3
    points[300:420] = points[300] + random.normal(size=(120, 4)) * 1e-9
    points[7] = points[8] = 1e160
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "vec_id long, embedding array<double>")
    for block in 40, 16_384:
        got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, recall=1.0, checked=900, block=block).collect()
        found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
        assert len(found) == len(got) == 45 * 10
        for i in range(0, 900, 20):
            with np.errstate(over="ignore"):
                distance = np.sqrt(((points - points[i]) ** 2).sum(1))
            distance[i] = np.inf
            for rank, row in enumerate(np.lexsort((np.arange(900), distance))[:10], 1):
                assert found[i, rank] == (row, pytest.approx(distance[row], rel=1e-14))


def test_neighbours_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(few, F.lit(True)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(1, 1, 2), (2, 1, 1)]
    assert neighbours.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
