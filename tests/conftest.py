"""Shared fixtures: one local Spark session and small dump tables built by each test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pagetally.session import build_session
from pagetally.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="pagetally-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagetally-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write the given rows as dump tables into a fresh folder and return its path.

    Tables not given are written empty (or, for the two parameter tables, with one
    default row each).
    """
    def build(titles=None, lines=None, leagues=None, stops=None, delimiters=None, name="tables"):
        folder = tmp_path / name
        rows = {
            "page_titles": [(pid, text, T0) for pid, text in (titles or [])],
            "link_lines": [_link_row(i, row) for i, row in enumerate(lines or [], start=1)],
            "league_members": list(leagues or []),
            "stop_words": [("default", w) for w in (stops if stops is not None else ["the"])],
            "delimiter_sets": [("default", delimiters if delimiters is not None else " _")],
        }
        for name, data in rows.items():
            spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return build


def _link_row(i, row):
    """A link_lines row from a bare line, or from ``(line_id, line)`` / a full tuple."""
    if isinstance(row, str) or row is None:
        return (i, "links/part-0.txt", i, row, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 5))
    if len(row) == 2:
        line_id, line = row
        return (line_id, "links/part-0.txt", line_id, line, T0 + dt.timedelta(minutes=line_id),
                T0 + dt.timedelta(minutes=line_id + 5))
    return row
