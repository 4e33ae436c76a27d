"""Commit-history reports on a small made-up commit log."""

import datetime as dt

from cartlake import schemas
from cartlake.operators import history


def _commits(spark):
    t = dt.datetime(2026, 9, 30, 6, 0, 0)
    h = dt.timedelta(hours=1)
    rows = [
        ("/lake/a/bronze/orders", 0, t, "STREAMING UPDATE", "Append", "q1", 0, 10, 1, "e"),
        ("/lake/a/bronze/orders", 1, t + h, "STREAMING UPDATE", "Append", "q1", 1, None, 1, "e"),
        ("/lake/a/bronze/orders", 1, t + h, "STREAMING UPDATE", "Append", "q1", 1, None, 1, "e"),
        ("/lake/a/bronze/orders", 3, t + 30 * h, "STREAMING UPDATE", "Append", "q2", 0, 5, 2, "e"),
        ("/lake/a/bronze/orders", 4, t + 31 * h, "STREAMING UPDATE", "Append", None, 0, 5, 2, "e"),
        ("/lake/a/bronze/orders", 5, t + 32 * h, "OPTIMIZE", None, None, None, None, 1, "e"),
        ("/lake/a/gold/customer_revenue", 2, t + 2 * h + dt.timedelta(seconds=1.5), "WRITE", "Overwrite",
         None, None, 7, 1, "e"),
        ("/lake/a/other/thing", 0, t, "WRITE", "Overwrite", None, None, 1, 1, "e"),
    ]
    return spark.createDataFrame(rows, schemas.COMMIT_SCHEMA)


def test_latest_commits_marks_missing_tables(spark):
    rows = {r["table_name"]: r for r in history.latest_commits(_commits(spark)).collect()}
    assert set(rows) == set(schemas.LAKE_TABLES)
    assert rows["bronze/orders"]["status"] == "ok" and rows["bronze/orders"]["version"] == 5
    assert rows["bronze/orders"]["operation"] == "OPTIMIZE"
    assert rows["silver/orders"]["status"] == "missing" and rows["silver/orders"]["version"] is None


def test_version_history_counts_gaps_inside_the_range(spark):
    r = {x["table_path"]: x for x in history.table_version_history(_commits(spark)).collect()}
    orders = r["/lake/a/bronze/orders"]
    assert (orders["commits"], orders["first_version"], orders["last_version"], orders["missing_versions"]) == (
        5, 0, 5, 1)
    gold = r["/lake/a/gold/customer_revenue"]
    assert (gold["commits"], gold["missing_versions"]) == (1, 0)


def test_stream_restarts(spark):
    r = history.stream_restarts(_commits(spark)).collect()
    assert len(r) == 1
    assert (r[0]["streaming_commits"], r[0]["query_ids"], r[0]["restarts"], r[0]["last_query_id"]) == (4, 2, 2, None)


def test_freshness_and_daily_volume(spark):
    fresh = {x["table_name"]: x["lag_seconds"] for x in history.table_freshness(_commits(spark)).collect()}
    assert fresh["bronze/orders"] == 0
    assert fresh["gold/customer_revenue"] == 30 * 3600 - 2  # 1.5 s short, rounded down
    daily = {(x["table_path"], str(x["commit_date"])): (x["commits"], x["rows_written"], x["files_written"])
             for x in history.rows_written_per_day(_commits(spark)).collect()}
    assert daily[("/lake/a/bronze/orders", "2026-09-30")] == (2, 10, 2)
    assert daily[("/lake/a/bronze/orders", "2026-10-01")] == (3, 10, 5)
