"""Lossless type inference for CSV columns.

Spark's schema inference reads the code ``007`` as 7, and rounds long IDs if their column also
contains a fraction. This module only assigns a type that represents every value exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.dates import parse_iso_date, strict_timestamp
from tallyhouse.functions.text import quoted
from tallyhouse.sources.schemas import MAX_DECIMAL_PRECISION, SchemaConflict, wider_type

# Accepted numeric formats. Values with a plus sign, a leading zero or a space remain strings.
INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?"
FLOAT_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity"

# Candidate types for a new column, in order of preference.
CANDIDATE_TYPES = (
    IntegerType(),
    LongType(),
    DecimalType(MAX_DECIMAL_PRECISION, 0),
    DoubleType(),
    BooleanType(),
    DateType(),
    TimestampNTZType(),
)


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _fraction_digits(text: Column) -> Column:
    return F.length(F.split_part(text, F.lit("."), F.lit(2)))


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, "[eE].*|[-.]", ""), F.lit("0"))


def try_cast_lossless(text: Column, dtype: DataType) -> Column:
    """Cast a string column to ``dtype``, returning null where the cast is invalid or lossy.

    A float or double cast is lossless if the significant digits survive a round trip to string.
    """
    value = text.try_cast(dtype)
    match dtype:
        case StringType():
            return text
        case BooleanType():
            return F.when(F.lower(text).isin("true", "false"), value)
        case IntegralType():
            return F.when(_matches_fully(text, INTEGER_PATTERN), value)
        case DecimalType(scale=scale):
            return F.when(
                _matches_fully(text, DECIMAL_PATTERN)
                & (_fraction_digits(text) <= scale),
                value,
            )
        case FloatType() | DoubleType():
            is_exact = _significant_digits(value.cast("string")) == _significant_digits(
                text
            )
            return F.when(_matches_fully(text, FLOAT_PATTERN) & is_exact, value)
        case DateType():
            return parse_iso_date(text)
        case TimestampNTZType():
            timestamp = strict_timestamp(F.replace(text, F.lit("T"), F.lit(" ")))
            return F.coalesce(timestamp, parse_iso_date(text).cast(dtype))
    return F.lit(None).cast(dtype)


def _profile_types(text: Column, dtypes: Sequence[DataType]) -> Column:
    """Build an aggregate reporting which types fit all values and the digits a decimal needs."""
    fits = [
        F.bool_and(text.isNull() | try_cast_lossless(text, dtype).isNotNull())
        for dtype in dtypes
    ]
    integer_part = F.ltrim(F.substring_index(text, ".", 1), F.lit("-"))
    return F.struct(
        F.count(text).alias("values"),
        F.array(*fits).alias("fits"),
        F.bool_and(_matches_fully(text, DECIMAL_PATTERN)).alias("is_decimal"),
        F.max(F.length(integer_part)).alias("whole"),
        F.max(_fraction_digits(text)).alias("scale"),
    )


def _can_widen(existing_type: DataType, new_type: DataType) -> bool:
    try:
        wider_type(existing_type, new_type, "")
    except SchemaConflict:
        return False
    return True


def _choose_type(
    profile: Row, dtypes: Sequence[DataType], existing_type: DataType | None
) -> DataType:
    lossless = [
        dtype
        for dtype, fits in zip(dtypes, profile.fits)
        if fits or not profile["values"]
    ]
    if profile.is_decimal and profile.whole + profile.scale <= MAX_DECIMAL_PRECISION:
        lossless.append(DecimalType(profile.whole + profile.scale, profile.scale))
    compatible = [
        dtype
        for dtype in lossless
        if existing_type is None or _can_widen(existing_type, dtype)
    ]
    return [*compatible, *lossless, StringType()][0]


def infer_and_cast_types(
    df: DataFrame, existing_types: Mapping[str, DataType]
) -> DataFrame:
    """Cast each string column to the first lossless type, inferred in one pass over all rows.

    A column's existing type is preferred, followed by types it can be widened with. Digits in a
    string column therefore remain strings, and a fraction widens a bigint to a decimal. Column
    names match case-insensitively. A new all-null column is typed as integer.
    """
    types_by_name = {name.lower(): dtype for name, dtype in existing_types.items()}
    columns = {name: F.col(quoted(name)) for name in df.columns}
    candidates = {
        name: list(
            dict.fromkeys(
                [types_by_name.get(name.lower(), CANDIDATE_TYPES[0]), *CANDIDATE_TYPES]
            )
        )
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    profile_exprs = [
        _profile_types(columns[name], dtypes) for name, dtypes in candidates.items()
    ]
    for name, profile in zip(
        candidates, df.agg(*profile_exprs).first() if profile_exprs else ()
    ):
        dtype = _choose_type(profile, candidates[name], types_by_name.get(name.lower()))
        columns[name] = try_cast_lossless(columns[name], dtype).alias(name)
    return df.select(*columns.values())
