"""Fields that an API sends otherwise than declared, before the readers turn their values into NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake import schemas

#: Beginnings of a variant's schema and the JSON type that each stands for.
JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
#: JSON types that a declared type takes.
FITS = {T.LongType: ["integer"], T.DoubleType: ["integer", "fraction"], T.StringType: ["string"], T.ArrayType: ["array"], T.StructType: ["object"]}
UNDECLARED, WRONG_TYPE = "undeclared", "wrong_type"
_PROBLEMS = "array<struct<field: string, json_type: string, problem: string>>"


def json_type(value: Column) -> Column:
    """The JSON type of a variant; numbers with a fraction, an exponent or too many digits are fractions."""
    schema, named = F.schema_of_variant(value), F.lit("fraction")
    for start, name in JSON_TYPES.items():
        named = F.when(schema.startswith(start), name).otherwise(named)
    return named


def _problem(field: Column, kind: Column, problem: str) -> Column:
    return F.array(F.struct(field.alias("field"), kind.alias("json_type"), F.lit(problem).alias("problem"))).cast(_PROBLEMS)


def _departures(value: Column, declared: T.DataType, path: str) -> Column:
    """Problems of a variant at a path: its own type, else those inside it."""
    kind, inside = json_type(value), F.array().cast(_PROBLEMS)
    if isinstance(declared, T.ArrayType):
        elements = value.try_cast("array<variant>")
        inside = F.flatten(F.transform(elements, lambda e: _departures(e, declared.elementType, f"{path}[]")))
    elif isinstance(declared, T.StructType):
        fields = value.try_cast("map<string, variant>")
        start = f"{path}." if path else ""
        unknown = F.filter(F.map_entries(fields), lambda f: ~f["key"].isin(declared.fieldNames()))
        parts = [F.flatten(F.transform(unknown, lambda f: _problem(F.concat(F.lit(start), f["key"]), json_type(f["value"]), UNDECLARED)))]
        parts += [_departures(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType, start + f.name) for f in declared.fields]
        inside = F.concat(*parts)
    return (F.when(value.isNull() | (kind == "null"), F.array().cast(_PROBLEMS))
            .when(kind.isin(FITS[type(declared)]), inside).otherwise(_problem(F.lit(path), kind, WRONG_TYPE)))


def schema_drift(landed: DataFrame) -> DataFrame:
    """Undeclared fields and wrong types per entity, UTC fetch hour, field and JSON type, with the records affected.

    A field is a path such as ``products[].quantity``. What lies inside an undeclared field isn't
    listed. Fields that are left out of the tables on purpose, such as passwords, are undeclared too.
    """
    record = F.try_parse_json("record")
    found = F.lit(None).cast(_PROBLEMS)
    for feed, schema in schemas.FEED_SCHEMAS.items():
        found = F.when(F.col("entity") == feed, _departures(record, schema, "")).otherwise(found)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    return (landed.select("entity", hour.alias("fetch_hour"), F.explode(F.array_distinct(found)).alias("found"))
            .groupBy("entity", "fetch_hour", "found.field", "found.json_type", "found.problem").agg(F.count("*").alias("records")))
