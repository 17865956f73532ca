"""Merge two schemas into the narrowest schema that represents both without data loss.

Merge order affects only the column order of the result.
Spark supports every type widening used here when reading Parquet, so existing files never need to
be rewritten.
"""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.text import quoted
from tallyhouse.operators.quality import DataQualityError

# Integer types from narrowest to widest, and the narrowest decimal that each can be read as.
INTEGER_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())
INTEGER_TO_DECIMAL = dict(zip(INTEGER_TYPES, map(DecimalType, (10, 10, 10, 20))))
# Types that can be widened to double without losing precision.
DOUBLE_COMPATIBLE_TYPES = {
    ByteType(),
    ShortType(),
    IntegerType(),
    FloatType(),
    DoubleType(),
}
MAX_DECIMAL_PRECISION = 38


class SchemaConflict(DataQualityError):
    """Raised when a column's stored and incoming types have no lossless common type."""


def sql_type(dtype: DataType) -> str:
    """Format a data type as SQL, quoting struct field names so that any name is valid."""
    match dtype:
        case StructType():
            fields = (
                f"{quoted(name)}:{field_type}"
                for name, field_type in get_column_types(dtype).items()
            )
            return f"struct<{','.join(fields)}>"
        case ArrayType():
            return f"array<{sql_type(dtype.elementType)}>"
        case MapType():
            return f"map<{sql_type(dtype.keyType)},{sql_type(dtype.valueType)}>"
    return dtype.simpleString()


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its SQL type."""
    return {field.name: sql_type(field.dataType) for field in schema}


def _wider_numeric_type(dtypes: set[DataType]) -> DataType | None:
    if dtypes <= set(INTEGER_TYPES):
        return max(dtypes, key=INTEGER_TYPES.index)
    if dtypes <= DOUBLE_COMPATIBLE_TYPES:
        return DoubleType()
    promoted_types = [INTEGER_TO_DECIMAL.get(dtype, dtype) for dtype in dtypes]
    if not all(isinstance(dtype, DecimalType) for dtype in promoted_types):
        return None
    scale = max(dtype.scale for dtype in promoted_types)
    precision = max(dtype.precision - dtype.scale for dtype in promoted_types) + scale
    return DecimalType(precision, scale) if precision <= MAX_DECIMAL_PRECISION else None


def wider_type(stored: DataType, offered: DataType, column: str) -> DataType:
    """Return the narrowest lossless common type.

    Raises ``SchemaConflict`` if there is none, e.g. for string and a number, or double and bigint.
    """
    match stored, offered:
        case StructType(), StructType():
            return wider_schema(stored, offered, f"{column}.")
        case ArrayType(), ArrayType():
            return ArrayType(
                wider_type(stored.elementType, offered.elementType, f"{column}[]")
            )
        case MapType(), MapType() if stored.keyType == offered.keyType:
            value_type = wider_type(stored.valueType, offered.valueType, f"{column}[]")
            return MapType(stored.keyType, value_type)
    if stored == offered:
        return stored
    if {stored, offered} == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if numeric_type := _wider_numeric_type({stored, offered}):
        return numeric_type
    stored_sql = sql_type(stored)
    incoming_sql = sql_type(offered)
    raise SchemaConflict(
        f"{column} is stored as {stored_sql} but comes as {incoming_sql}"
    )


def wider_schema(
    stored: StructType, offered: StructType, prefix: str = ""
) -> StructType:
    """Merge two schemas, stored columns first. Names match case-insensitively, as in Spark."""
    fields: dict[str, StructField] = {}
    for field in (*stored, *offered):
        existing = fields.get(field.name.lower(), field)
        dtype = wider_type(existing.dataType, field.dataType, prefix + existing.name)
        fields[field.name.lower()] = StructField(existing.name, dtype)
    return StructType(list(fields.values()))
