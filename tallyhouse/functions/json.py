"""Expressions for serializing JSON property bags and parsing untrusted JSON.

A ``JsonSchema`` declares the fields to extract. It maps each key to a SQL type or, for an array of
objects, to the schema of its elements.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.json_scanner import (
    INTEGER_TYPES,
    MEMBER_SCHEMA,
    MEMBERS_FIELD,
    JsonSchema,
    scan_object,
)


def json_object(*fields: Column | str) -> Column:
    """Serialize the named fields, in order, as a compact JSON object that includes nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_text(document: Column, key: str) -> Column:
    """Extract a top-level value as a string. Return null for a missing key or a JSON null."""
    return F.get_json_object(document, f"$['{key}']")


def parse_json_strict(text: Column) -> Column:
    """Parse text containing exactly one JSON value into a variant; otherwise return null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash appended as a sentinel, which the parser only reaches if
    there is none. Duplicate keys and very long numbers, strings or documents also return null; use
    ``parse_json_unbounded`` for those.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    # Bind the parsed array to a lambda variable so that it is parsed only once.
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap)[0]


def with_member_metadata(schema: JsonSchema) -> JsonSchema:
    """Extend the schema so each object also lists its members' ``key`` and ``json_type``."""
    nested = {
        key: with_member_metadata(dtype)
        for key, dtype in schema.items()
        if not isinstance(dtype, str)
    }
    return {**schema, **nested, MEMBERS_FIELD: MEMBER_SCHEMA}


def _members(variant: Column) -> Column:
    def describe_member(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(
                F.try_variant_get(value, "$", "map<string,variant>").isNotNull(),
                "object",
            )
            .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
            .when(F.is_variant_null(value), "null")
            .when(F.schema_of_variant(value) == "STRING", "string")
            .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("key"), json_type.alias("json_type"))

    entries = F.map_entries(F.try_variant_get(variant, "$", "map<string,variant>"))
    return F.transform(entries, describe_member)


def extract_typed_field(variant: Column, key: str, dtype: "str | Shape") -> Column:
    """Extract a variant field as a SQL type or an array of structs; null on a type mismatch.

    Integers must be in-range JSON integers, so ``"7"``, ``7.0`` and ``true`` return null.
    Dates must be valid and formatted as ``yyyy-MM-dd``.
    """
    path = f"$['{key}']"
    if key == MEMBERS_FIELD:
        return _members(variant)
    if not isinstance(dtype, str):
        elements = F.try_variant_get(variant, path, "array<variant>")
        return F.transform(elements, lambda element: variant_to_struct(element, dtype))
    if dtype == "date":
        return parse_iso_date(F.try_variant_get(variant, path, "string"))
    field = F.try_variant_get(variant, path, dtype)
    if dtype in INTEGER_TYPES:
        source_type = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
        return F.when(source_type == "BIGINT", field)
    return field


def variant_to_struct(variant: Column, schema: JsonSchema) -> Column:
    """Convert a variant to a struct matching ``schema``. All fields are null for a non-object."""
    return F.struct(
        *[
            extract_typed_field(variant, key, dtype).alias(key)
            for key, dtype in schema.items()
        ]
    )


def has_valid_string_fields(variant: Column, schema: JsonSchema) -> Column:
    """Return whether every field declared as a string is a JSON string, null or missing.

    Variants lose the original JSON text of other types, so ``variant_to_struct`` cannot recover it.
    """
    is_valid = F.lit(True)
    for key, dtype in schema.items():
        if not isinstance(dtype, str) and key != MEMBERS_FIELD:
            elements = F.try_variant_get(variant, f"$['{key}']", "array<variant>")
            is_valid &= F.forall(
                elements, lambda element: has_valid_string_fields(element, dtype)
            )
        elif dtype == "string":
            field = F.try_variant_get(variant, f"$['{key}']", "variant")
            is_valid &= F.schema_of_variant(field).isin("STRING", "VOID")
    return F.coalesce(is_valid, F.lit(True))


def _cast_string_fields(fields: Column, schema: JsonSchema) -> Column:
    def cast_field(field: Column, dtype: "str | Shape") -> Column:
        if not isinstance(dtype, str):
            return F.transform(
                field, lambda element: _cast_string_fields(element, dtype)
            )
        return parse_iso_date(field) if dtype == "date" else field.try_cast(dtype)

    return F.struct(
        *[cast_field(fields[key], dtype).alias(key) for key, dtype in schema.items()]
    )


def _string_schemas(schema: JsonSchema) -> tuple[str, pa.DataType]:
    """Return the SQL and Arrow types for ``schema`` with every leaf field typed as a string."""
    sql_fields, arrow_fields = [], []
    for key, dtype in schema.items():
        nested = None if isinstance(dtype, str) else _string_schemas(dtype)
        sql_fields.append(
            f"`{key}`: array<{nested[0]}>" if nested else f"`{key}`: string"
        )
        arrow_fields.append((key, pa.list_(nested[1]) if nested else pa.string()))
    return f"struct<{', '.join(sql_fields)}>", pa.struct(arrow_fields)


def parse_json_unbounded(text: Column, schema: JsonSchema) -> Column:
    """Parse one JSON object of any size or depth into a struct; return null for other input.

    The result matches ``variant_to_struct``. Non-string values in string fields keep their raw JSON
    text, and duplicate keys resolve to the last value. This runs as a Python UDF, so reserve it for
    the few records that ``parse_json_strict`` rejects or that fail ``has_valid_string_fields``.
    """
    sql_type, arrow_type = _string_schemas(schema)

    @F.arrow_udf(sql_type)
    def parse(payloads: pa.Array) -> pa.Array:
        decoded = (
            (payload.as_py() or b"").decode(errors="replace") for payload in payloads
        )
        return pa.array(
            [scan_object(payload, schema) for payload in decoded], arrow_type
        )

    string_fields = parse(text.cast("binary"))
    return F.when(string_fields.isNotNull(), _cast_string_fields(string_fields, schema))
