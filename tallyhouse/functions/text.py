"""Expressions for parsing values from free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"[0-9]++(?:\.[0-9]++)?"
# A quoted or unquoted CSV field. Possessive quantifiers avoid a backtracking stack on long fields.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def contains_marker(text: Column, marker: str, if_null: bool | None = False) -> Column:
    """Return whether the text contains ``marker`` (case-sensitive); ``if_null`` for null text."""
    return F.coalesce(text.contains(marker), F.lit(if_null))


def clock_minutes(text: Column) -> Column:
    """Parse ``M:S`` or ``M`` into fractional minutes, returning null for other formats."""
    minutes, seconds = (
        F.split_part(text, F.lit(":"), F.lit(position)) for position in (1, 2)
    )
    fraction = F.when(seconds == "", 0.0).otherwise(seconds.try_cast("double") / 60)
    is_valid = text.rlike(rf"\A{DECIMAL}(?::{DECIMAL})?\z")
    return F.when(is_valid, minutes.try_cast("double") + fraction)


def whole_number(text: Column) -> Column:
    """Parse 1 to 38 ASCII digits without precision loss, returning null for other input."""
    return F.when(text.rlike(r"\A[0-9]{1,38}\z"), text.try_cast("decimal(38,0)"))


def csv_fields(line: Column, num_fields: int) -> Column:
    """Parse a CSV line into an array of ``num_fields`` values, with null for empty fields.

    Unlike ``from_csv``, which parses permissively, this returns null if the line has the wrong
    number of fields or a stray double quote.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        value = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '""'), value)

    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({CSV_FIELD}),"))
    is_valid = terminated.rlike(rf"\A(?:{CSV_FIELD},){{{num_fields}}}\z")
    return F.when(is_valid, F.transform(fields, unquote))
