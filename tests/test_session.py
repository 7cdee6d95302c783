"""Session helpers: the broadcast row bound read from the session's threshold."""

from __future__ import annotations

from pagetally.session import broadcast_rows


def test_broadcast_rows_follows_the_threshold(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        for value, rows in [("33554432", 2097152), ("10MB", 655360), ("1g", 67108864), ("-1", 0)]:
            spark.conf.set(key, value)
            assert broadcast_rows(spark, 16) == rows
    finally:
        spark.conf.set(key, before)
