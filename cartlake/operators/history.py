"""Reports over table commit records.

Commit records have one row per table version: ``table_path``, ``version``,
``commit_ts``, ``operation``, ``output_mode``, ``query_id``, ``epoch_id``,
``num_output_rows``, ``num_files``, ``engine_info``. Rows equal in path and
version are copies of one commit and count once. These reports work on the
lake's own commit log and on commit records exported from other lakes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X

#: Operations that leave exactly the rows they log; others append.
WHOLE_TABLE = ["WRITE", "OPTIMIZE", "DELETE"]

# A table path is <root>/<layer>/<table>.
_PATH_PATTERN = r"^(.+)/([^/]+/[^/]+)$"


def split_table_path(path: Column) -> tuple[Column, Column]:
    """Root (``/lake/R``) and table name (``layer/table``) of a table path."""
    root = F.nullif(F.regexp_extract(path, _PATH_PATTERN, 1), F.lit(""))
    name = F.nullif(F.regexp_extract(path, _PATH_PATTERN, 2), F.lit(""))
    return root, name


def unique_commits(commits: DataFrame) -> DataFrame:
    """One row per (table_path, version)."""
    return commits.dropDuplicates(["table_path", "version"])


def latest_commits(commits: DataFrame, expected_tables: list[str] = schemas.LAKE_TABLES) -> DataFrame:
    """Latest version, time and operation of every expected table of every root.

    Each root present gets one row per expected table; a table without commits
    is reported ``missing`` instead of aborting the report. Paths outside the
    expected names are ignored.
    """
    root, name = split_table_path(F.col("table_path"))
    parsed = commits.select(root.alias("root"), name.alias("table_name"), "version", "commit_ts",
                            "operation").where(F.col("root").isNotNull())
    expected = (parsed.select("root").distinct()
                .select("root", F.explode(F.array(*[F.lit(t) for t in expected_tables])).alias("table_name")))
    newest = (parsed.where(F.col("table_name").isin(expected_tables))
              .groupBy("root", "table_name")
              .agg(F.max(F.struct("version", "commit_ts", "operation")).alias("_c")))
    return (expected.join(newest, ["root", "table_name"], "left")
            .select("root", "table_name",
                    F.when(F.col("_c").isNull(), "missing").otherwise("ok").alias("status"),
                    F.col("_c.version").alias("version"),
                    F.col("_c.commit_ts").alias("commit_ts"),
                    F.col("_c.operation").alias("operation")))


def table_version_history(commits: DataFrame) -> DataFrame:
    """Per table: commits, version range, versions missing inside it, first and last commit time."""
    return (unique_commits(commits).groupBy("table_path")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.min("version").alias("first_version"),
                 F.max("version").alias("last_version"),
                 F.min_by("commit_ts", "version").alias("first_commit_ts"),
                 F.max_by("commit_ts", "version").alias("last_commit_ts"))
            .select("table_path", "commits", "first_version", "last_version",
                    (F.col("last_version") - F.col("first_version") + 1 - F.col("commits"))
                    .alias("missing_versions"),
                    "first_commit_ts", "last_commit_ts"))


def stream_restarts(commits: DataFrame) -> DataFrame:
    """Per streamed table: streaming commits, distinct query ids and writer restarts.

    A restart is a streaming commit whose query id differs (NULL-safely) from
    the previous streaming commit's, by version.
    """
    streamed = unique_commits(commits.where(F.col("operation") == "STREAMING UPDATE"))
    w = Window.partitionBy("table_path").orderBy("version")
    flagged = streamed.withColumn(
        "_restart",
        (F.row_number().over(w) > 1) & ~F.col("query_id").eqNullSafe(F.lag("query_id").over(w)))
    return (flagged.groupBy("table_path")
            .agg(F.count(F.lit(1)).alias("streaming_commits"),
                 F.count_distinct("query_id").alias("query_ids"),
                 F.count(F.when(F.col("_restart"), 1)).alias("restarts"),
                 F.max_by("query_id", "version").alias("last_query_id")))


def table_freshness(commits: DataFrame) -> DataFrame:
    """Per table: last commit time and its lag behind the newest table of the same root."""
    root, name = split_table_path(F.col("table_path"))
    last = (unique_commits(commits)
            .select(root.alias("root"), name.alias("table_name"), "version", "commit_ts")
            .where(F.col("root").isNotNull())
            .groupBy("root", "table_name")
            .agg(F.max_by("commit_ts", "version").alias("last_commit_ts")))
    per_root = last.groupBy("root").agg(F.max("last_commit_ts").alias("root_last_commit_ts"))
    lag = F.floor((F.unix_micros("root_last_commit_ts") - F.unix_micros("last_commit_ts")) / F.lit(1_000_000))
    return (last.join(per_root, "root")
            .select("root", "table_name", "last_commit_ts", "root_last_commit_ts",
                    lag.cast("bigint").alias("lag_seconds")))


def rows_written_per_day(commits: DataFrame) -> DataFrame:
    """Per table and UTC day: commits, rows and files written (every operation counts)."""
    return (unique_commits(commits)
            .groupBy("table_path", X.utc_date("commit_ts").alias("commit_date"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum("num_output_rows").alias("rows_written"),
                 F.sum("num_files").alias("files_written")))


def logged_writes(commits: DataFrame) -> DataFrame:
    """Per table: its highest version with time and operation, and the rows that its commits say it holds.

    That is what the last commit that wrote the whole table left there, and what later ones appended.
    """
    commits = unique_commits(commits)
    whole = (commits.groupBy("table_path")
             .agg(F.max(F.when(F.col("operation").isin(WHOLE_TABLE), F.col("version"))).alias("_whole")))
    counted = F.when(F.col("_whole").isNull() | (F.col("version") >= F.col("_whole")), F.col("num_output_rows"))
    last = F.max(F.struct("version", "commit_ts", "operation")).alias("_c")
    return (commits.join(whole, "table_path").groupBy("table_path").agg(last, F.sum(counted).alias("rows_logged"))
            .select("table_path", "_c.version", "_c.commit_ts", "_c.operation", "rows_logged"))
