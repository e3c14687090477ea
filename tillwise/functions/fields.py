"""Split delimited records and parse their fields into typed values.

Spark's CSV parser repairs stray quotes and reads an empty quoted field as null. Ingestion must
report stray quotes and preserve empty strings, so records are split with regular expressions.
Quantifiers are possessive, which keeps matching linear in the record length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType

from tillwise.schema import AMOUNT, ID, TEXT, TIME

QUOTE = '"'
DELIMITERS = ("\t", ",")

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_DAY_FIRST_DATE = r"(\d{1,2})\.(\d{1,2})\.((?!0000)\d{4})"
_YEAR_FIRST_DATE = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"

# Required format for each non-string type; Spark's casts alone are too permissive.
_VALUE_PATTERNS = {
    ID: r"[+-]?\d++",
    AMOUNT: r"[+-]?\d++(?:\.\d++)?",
    TIME: rf"(?:{_DAY_FIRST_DATE}|{_YEAR_FIRST_DATE}) {_TIME_OF_DAY}",
    DoubleType(): r"[+-]?\d++(?:\.\d++)?(?:[Ee][+-]?\d++)?",
    BooleanType(): "true|false",
}


def check_delimiter(delimiter: str) -> None:
    if len(delimiter) != 1 or delimiter in f"{QUOTE}\r\n":
        raise ValueError(
            f"delimiter must be one character, no quote or line end: {delimiter!r}"
        )


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this allows no trailing newline."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def split_record(
    record: Column, delimiter: Column, delimiters: Sequence[str]
) -> Column:
    """Split a record into fields with quotes intact, or return null for a stray or unclosed quote.

    ``delimiters`` lists the possible values of ``delimiter``, so each pattern is compiled only once.
    """
    return F.coalesce(
        *[F.when(delimiter == sep, _split_at(record, sep)) for sep in delimiters]
    )


def _field_patterns(delimiter: str) -> tuple[str, str]:
    """Return the regex patterns for the separator and for one complete field."""
    check_delimiter(delimiter)
    separator = re.escape(delimiter)
    return separator, f'"{_QUOTED_TEXT}"|[^"{separator}]*+'


def classify_line_quoting(
    line: Column, delimiter: Column, delimiters: Sequence[str]
) -> dict[str, Column]:
    """Return predicates for whether a line can open, continue or close a multiline record.

    A line ``opens`` a record if it is well formed up to a trailing unclosed quoted field. Parsed
    from inside such a field, it ``continues`` the record if it also ends inside quotes, and
    ``closes`` it if it ends well formed. A quote within an unquoted field does not open a record.
    """

    def build_patterns(sep: str) -> dict[str, str]:
        separator, field = _field_patterns(sep)
        open_pattern = f'(?:(?:{field}){separator})*+"{_QUOTED_TEXT}'
        return {
            "opens": open_pattern,
            "continues": f'{_QUOTED_TEXT}(?:"{separator}{open_pattern})?',
            "closes": f'{_QUOTED_TEXT}"(?:{separator}(?:{field}))*+',
        }

    def matches_role(role: str) -> Column:
        cases = [
            F.when(delimiter == sep, matches_fully(line, build_patterns(sep)[role]))
            for sep in delimiters
        ]
        return F.coalesce(*cases)

    return {role: matches_role(role) for role in ("opens", "continues", "closes")}


def _split_at(record: Column, delimiter: str) -> Column:
    separator, field = _field_patterns(delimiter)
    has_valid_quoting = matches_fully(
        record, rf"(?:{field})(?:{separator}(?:{field}))*+"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(rf"{separator}({field})")
    )
    return F.when(~record.contains(QUOTE), F.split(record, separator)).when(
        has_valid_quoting, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it was quoted."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(field.startswith(QUOTE), unescaped).when(field != "", field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if invalid. ``TEXT`` values are unchanged."""
    if data_type == TEXT:
        return text
    trimmed = F.trim(text)
    normalized = (
        F.regexp_replace(trimmed, _DAY_FIRST_DATE, "$3-$2-$1")
        if data_type == TIME
        else trimmed
    )
    return F.when(
        matches_fully(trimmed, _VALUE_PATTERNS[data_type]),
        normalized.try_cast(data_type),
    )


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value to round-trip through :func:`parse_value`, with amounts in full fixed point."""
    if data_type != AMOUNT:
        return value.cast("string")
    # Casting may use scientific notation near 0; format_number avoids that but is much slower.
    zero = "0." + "0" * AMOUNT.scale
    return (
        F.when(F.abs(value) >= 1, value.cast("string"))
        .when(value == 0, zero)
        .otherwise(F.call_function("format_number", value, F.lit(zero)))
    )
