"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate the text after ``num_words`` words, preserving the original whitespace."""
    num_words = num_words.cast("int")
    parts = F.split(text, F.lit(f"(?<=[^{SPACE}])(?=[{SPACE}])"), num_words + 1)
    return F.array_join(F.slice(parts, 1, num_words), "")


def fold(key: str, num_folds: int) -> Column:
    """Assign a deterministic fold in ``[0, num_folds)`` from the CRC-32 of the key as a string."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % num_folds


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array from one or more numbers, avoiding a plan node per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), levels), array, scan_step)

    return bind(values, scan)


def pack_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so helper columns cannot collide with input columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in helper_cols.items()],
    )


def packed_field_path(name: str) -> str:
    """Return the nested field path of a column packed by ``pack_rows``."""
    return f"row.`{name}`"


def unpack_rows(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_rows``, overwriting or appending ``result_cols``."""
    row = F.col("row")
    for name, value in result_cols.items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def document_key(key: str, text: str) -> Column:
    """Build a join key from ``id`` and a text ``digest``, since ids may be duplicated or null."""
    return F.struct(
        F.col(key).alias("id"), F.xxhash64(null_to_empty(text)).alias("digest")
    )


def null_safe_key(value: Column | str) -> Column:
    """Wrap a value in a struct to make a null-safe join key."""
    return F.named_struct(F.lit("value"), value)
