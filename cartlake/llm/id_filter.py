"""Telling rows of a large table apart by ids of another, without shuffling the large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the broadcast filter, so its size is at most 4 MB however many ids there are.
BITS = 1 << 25


def with_filter(rows: DataFrame, ids: DataFrame, id_col: str = "id", name: str = "may_match", bits: int = BITS) -> DataFrame:
    """Add whether a row's id may be among ``ids`` (one column): never false for one that is, rarely true for others.

    A bit per hashed id is sent to every task. With very many ids more rows pass, so what
    follows must still compare the ids themselves.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(bits))
    ids = ids.select(F.col(ids.columns[0]).alias(id_col))
    maps = ids.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (at % 8).cast("int")) == 1
    return (rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_part", "left")
            .withColumn(name, F.coalesce(found, F.lit(False)) & F.col(id_col).isNotNull()).drop("_part", "_bits"))
