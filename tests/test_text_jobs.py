"""The six jobs from text files to text files, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from pagetally.plans import text_jobs
from pagetally.sources.text import read_key_values, read_numbered_lines


@pytest.fixture
def dumps(tmp_path):
    files = {"titles": "Red_River\r\nThe_River\nred red\rBlue\n\n", "stops": "the\nList\n", "delimiters": " _\n",
             "links": "1: 2 3 3\n4: 3\n4: 3\n5:\nbad: 1\n\n2: 2\n", "league": "3\n2\n\n9\n2\n"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return {name: str(tmp_path / name) for name in files} | {"out": str(tmp_path / "out")}


def lines(spark, path):
    return [row["line"] for row in read_numbered_lines(spark, path).orderBy("pos").collect()]


def test_title_jobs(spark, dumps):
    words = dumps["titles"], dumps["stops"], dumps["delimiters"]
    text_jobs.title_count(spark, *words, dumps["out"] + "1")
    assert lines(spark, dumps["out"] + "1") == ["blue\t1", "red\t3", "river\t2"]
    text_jobs.top_titles(spark, *words, dumps["out"] + "2", n=2)
    assert lines(spark, dumps["out"] + "2") == ["river\t2", "red\t3"]
    text_jobs.top_title_statistics(spark, *words, dumps["out"] + "3", n=2)
    assert lines(spark, dumps["out"] + "3") == ["Mean\t2", "Sum\t5", "Min\t2", "Max\t3", "Var\t0"]
    with pytest.raises(AnalysisException):  # never replaces earlier output
        text_jobs.title_count(spark, *words, dumps["out"] + "1")


def test_link_jobs(spark, dumps):
    text_jobs.orphan_pages(spark, dumps["links"], dumps["out"] + "1")
    assert lines(spark, dumps["out"] + "1") == ["1", "4", "5"]
    with pytest.raises(AnalysisException):
        text_jobs.orphan_pages(spark, dumps["links"], dumps["out"] + "1")
    for n, want in (3, ["5\t0", "2\t2", "3\t4"]), (1, ["3\t4"]):  # the second run replaces the first
        text_jobs.top_popular_links(spark, dumps["links"], dumps["out"] + "2", n)
        assert lines(spark, dumps["out"] + "2") == want
    for _ in range(2):
        text_jobs.popularity_league(spark, dumps["links"], dumps["league"], dumps["out"] + "3")
        assert lines(spark, dumps["out"] + "3") == ["2\t0", "3\t1"]


def test_bad_saved_count_fails(spark, tmp_path):
    (tmp_path / "counts").write_text("red\t3\nriver\tmany\n")
    with pytest.raises(Exception, match="not a key<TAB>count line"):
        read_key_values(spark, str(tmp_path / "counts")).collect()
