"""Readers for the three raw feeds and for lake tables.

A feed arrives either as landed NDJSON files (one folder per entity, file names
carrying the load stamp) or as a parsed record table in Parquet that already
holds the declared fields plus ``source_file``. Both readers return the same
columns: ``source_file`` followed by the declared fields, so bronze code does
not care which one it is given, nor whether the frame is a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake import schemas
from cartlake.sources import fs, versions


def _reader(spark: SparkSession, streaming: bool, max_files_per_trigger: int | None):
    if not streaming:
        return spark.read
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def landed_schema(feed: str) -> T.StructType:
    """A feed's declared schema, but with cart lines as variants, for ``with_cart_lines``."""
    values = T.StructField("products", T.ArrayType(T.VariantType()))
    return T.StructType([values if f.name == "products" else f for f in schemas.FEED_SCHEMAS[feed]])


def with_cart_lines(carts: DataFrame) -> DataFrame:
    """Read the elements of ``products`` one by one.

    Only a JSON object can be a cart line, and only a whole number its product or
    quantity. Anything else becomes NULL and the rest of the cart survives.
    """
    def whole(element: Column, name: str) -> Column:
        found = F.variant_get(element, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(found) == "BIGINT", F.variant_get(found, "$", "bigint")).alias(name)

    return carts.withColumn("products", F.transform("products", lambda e: F.when(
        F.schema_of_variant(e).startswith("OBJECT"), F.struct(*[whole(e, n) for n in schemas.CART_LINE.fieldNames()]))))


def read_landed_files(spark: SparkSession, root: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of the landing job, one per response, with what their folders say of it.

    Read from the root of the landing folder, where the job's log lists the files that count.
    A condition on ``source_file`` skips whole files.
    """
    files = (_reader(spark, streaming, max_files_per_trigger)
             .option("wholetext", "true").option("recursiveFileLookup", "true")
             .schema("value string").format("text").load(root)
             .select(F.col("_metadata.file_path").alias(schemas.SOURCE_FILE), "value"))

    def named(name: str) -> Column:
        return F.regexp_extract(schemas.SOURCE_FILE, f"/{name}=([^/]+)/", 1)

    return files.select("*", named("response").cast("bigint").alias("response_id"), named("fetched").cast("bigint").alias("fetched"),
                        F.url_decode(named("entity")).alias("entity"))


def read_landed_records(spark: SparkSession, root: str, entity: str | None = None, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records of one entity or all, each with its place: ``source_file``, ``response_id``, ``entity``,
    ``element_index``, ``record`` (JSON text) and ``record_order``.

    The landing job writes one file per response, with a line for each element of its array.
    ``record_order`` is the fetch time, the response and the element, so that the newest of
    several records can be told even within one response.
    """
    folder = f"/entity={entity}/outcome=landed/" if entity else "/outcome=landed/"
    files = read_landed_files(spark, root, streaming, max_files_per_trigger).where(F.col(schemas.SOURCE_FILE).contains(folder))
    return (files.select(schemas.SOURCE_FILE, "response_id", "fetched", "entity",
                         F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("element_index", "record"))
            .where("record <> ''")  # the file of an empty array
            .select(schemas.SOURCE_FILE, "response_id", "entity", "element_index", "record",
                    F.array("fetched", "response_id", F.col("element_index").cast("bigint")).alias(schemas.RECORD_ORDER)))


def parse_landed(records: DataFrame, feed: str, keep: list[str]) -> DataFrame:
    """Read the JSON text in ``record`` by a feed's declared schema, beside the columns to ``keep``.

    Unknown fields are ignored and a field whose type does not fit becomes NULL.
    """
    parsed = records.select(*keep, F.from_json("record", landed_schema(feed)).alias("r")).select(*keep, "r.*")
    return with_cart_lines(parsed) if feed == "orders" else parsed


def read_landed_feed(spark: SparkSession, path: str, feed: str, streaming: bool = False,
                     with_version: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed NDJSON records of one feed with its declared schema.

    Files are found recursively under ``path``; unknown fields are ignored and a
    mistyped field or cart line becomes NULL (Spark's PERMISSIVE JSON mode).
    ``source_file`` is the landed file's path, whose stamp names the load.
    """
    schema = landed_schema(feed)
    if with_version:
        schema = T.StructType(list(schema.fields) + [T.StructField("__v", T.LongType())])
    df = (_reader(spark, streaming, max_files_per_trigger)
          .schema(schema)
          .option("recursiveFileLookup", "true")
          .json(path))
    df = df.select(F.col("_metadata.file_path").alias(schemas.SOURCE_FILE), *schema.fieldNames())
    return with_cart_lines(df) if feed == "orders" else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows of a narrow source over the cluster's task slots.

    One file (or one Parquet row group) is read by one task, so everything up
    to the first shuffle would run on one core. A round-robin repartition to the
    default parallelism fixes that.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_record_table(spark: SparkSession, path: str, feed: str, streaming: bool = False,
                      with_version: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parsed record table (Parquet) of one feed with its declared schema.

    ``path`` may be a folder of Parquet files or a single file. A stream over a
    single file watches its folder, restricted to that file name, because
    Spark's file stream source lists folders, and spreads each micro-batch.
    """
    return _read_parquet(spark, path, schemas.record_schema(feed, with_version), streaming, max_files_per_trigger)


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType, streaming: bool,
                  max_files_per_trigger: int | None) -> DataFrame:
    reader = _reader(spark, streaming, max_files_per_trigger).schema(schema)
    single_file = fs.is_file(spark, path)
    if streaming:
        if single_file:
            folder, name = fs.split_file(path)
            return spread(reader.option("pathGlobFilter", name).parquet(folder))
        # Deliveries may arrive in sub-folders; they are files of one table, not partitions.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    if single_file:
        return reader.parquet(path)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def read_source_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a source table with all its columns."""
    return spark.read.parquet(path)


def stream_responses(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table of fetched API responses as a stream, for the landing job."""
    return _read_parquet(spark, path, schemas.API_RESPONSES, True, max_files_per_trigger)


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet",
              streaming: bool = False, with_version: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed given as JSON lines (``fmt='json'``), as files of the landing job (``'landed'``) or as a record table."""
    if fmt == "landed":
        records = read_landed_records(spark, path, feed, streaming, max_files_per_trigger)
        return parse_landed(records, feed, [schemas.SOURCE_FILE, schemas.RECORD_ORDER])
    if fmt == "json":
        return read_landed_feed(spark, path, feed, streaming, with_version, max_files_per_trigger)
    return read_record_table(spark, path, feed, streaming, with_version, max_files_per_trigger)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", streaming: bool = False, metadata: bool = False) -> DataFrame:
    """Read a lake table in batch, or the rows appended to it as a stream.

    Streams over Parquet need the schema up front; reading the table root makes
    Spark honour the file sink's commit log, so half-written batches are never
    seen. Of a table with versions the published one is read, and of a compacted one the
    later files too. ``metadata`` adds each row's file as ``_file``.
    """
    reader = spark.readStream if streaming else spark.read
    if schema is not None and fmt == "parquet":
        # Parquet streams need the schema up front; table formats with their
        # own log (e.g. Delta) carry it themselves and reject a given one.
        reader = reader.schema(schema)
    if fmt != "parquet" or streaming:
        return reader.format(fmt).load(path)
    version = versions.published(spark, path)

    def rows(folder: str, after: int | None = None) -> DataFrame:
        df = reader.parquet(folder)
        columns = df.columns + [F.col("_metadata").alias("_file")] * metadata
        if after is not None:  # skips whole files
            df = df.where(F.col("_metadata.file_modification_time") > F.timestamp_micros(F.lit(after)))
        return df.select(*columns)

    stored = rows(version.path)
    return stored if version.until is None else stored.unionByName(rows(path, version.until))
