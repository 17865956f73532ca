"""Schema drift detection for JSON payloads.

Parsing is permissive: unknown keys are skipped and values of the wrong type become null. The
profile reports the resulting data loss, so that renamed keys and type changes do not go unnoticed.
"""

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import concat_arrays
from tallyhouse.functions.json_scanner import MEMBERS_FIELD, JsonSchema
from tallyhouse.operators.rows import union_all


def _fields(value: Column, schema: JsonSchema) -> Column:
    """Return the ``key``, ``json_type`` and ``outcome`` of each field in the object or schema."""
    members = concat_arrays(value[MEMBERS_FIELD])
    has_value = F.create_map(
        *chain(*[(F.lit(key), value[key].isNotNull()) for key in schema])
    )

    def classify_field(key: Column, json_type: Column) -> Column:
        outcome = (
            F.when(json_type.isNull(), "missing")
            .when(has_value[key].isNull(), "ignored")
            .when(has_value[key] | (json_type == "null"), "read")
            .otherwise("lost")
        )
        return F.struct(
            key.alias("key"), json_type.alias("json_type"), outcome.alias("outcome")
        )

    missing_keys = F.array_except(F.lit(list(schema)), members["key"])
    return F.concat(
        F.transform(
            members, lambda member: classify_field(member["key"], member["json_type"])
        ),
        F.transform(
            missing_keys, lambda key: classify_field(key, F.lit(None).cast("string"))
        ),
    )


def _iter_nested_objects(
    objects: DataFrame, schema: JsonSchema, path: str
) -> Iterator[DataFrame]:
    value = F.col("value")
    yield objects.select(
        "time", F.lit(path).alias("parent"), F.inline(_fields(value, schema))
    )
    for key, field_type in schema.items():
        if not isinstance(field_type, str):
            elements = objects.select("time", F.explode(value[key]).alias("value"))
            yield from _iter_nested_objects(elements, field_type, f"{path}.{key}[*]")


def field_profile(
    df: DataFrame, payload_col: str, schema: JsonSchema, time_col: str
) -> DataFrame:
    """Count the ``objects`` at each ``parent`` path by ``key``, ``json_type`` and ``outcome``.

    ``payload_col`` must be parsed with ``with_member_metadata(schema)``; null payloads are skipped.
    A declared key is ``read``, ``missing``, or ``lost`` if its value does not match the declared
    type. Undeclared keys are ``ignored``, along with their nested content. For an array element
    that is not an object, every key is missing. ``first_seen`` and ``last_seen`` are the minimum
    and maximum of ``time_col``.
    """
    objects = (
        df.filter(F.isnotnull(payload_col))
        .select(time_col, payload_col)
        .toDF("time", "value")
    )
    return (
        union_all(_iter_nested_objects(objects, schema, "$"))
        .groupBy("parent", "key", "json_type", "outcome")
        .agg(
            F.count("*").alias("objects"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
