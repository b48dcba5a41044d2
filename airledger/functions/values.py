"""Parsers for raw string values: null markers, numbers and dates.

Each parser takes and returns a SQL expression string. Unparseable values evaluate to null.
"""

from airledger.functions.sql_text import literal
from airledger.layouts import DATE_COLUMNS, NUMBER_COLUMNS, NUMBER_TYPE

# Strings that represent null in source files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# Validate the format before casting, because a cast alone also accepts ' 5', '1e3' and '2017-09'.
NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_MONTH_FIRST_PATTERN = r"^\d\d?/\d\d?/(?:19|20)?\d\d\z"
_FULL_MONTH_FIRST_PATTERN = r"^\d\d?/\d\d?/(?:19|20)\d\d\z"
_ISO_DATE_PATTERN = r"^(?:19|20)\d\d-\d\d-\d\d\z"

_NULL_MARKERS_SQL = ", ".join(literal(marker) for marker in NULL_MARKERS)


def is_present(value: str) -> str:
    """Check that ``value`` is neither null nor a null marker. Never evaluates to null."""
    return f"({value} IS NOT NULL AND {value} NOT IN ({_NULL_MARKERS_SQL}))"


def as_text(value: str) -> str:
    """Convert null markers to null, leaving other strings unchanged."""
    return f"if({value} IN ({_NULL_MARKERS_SQL}), NULL, {value})"


def as_number(value: str) -> str:
    """Parse a signed decimal with optional thousands separators, rounding half away from zero."""
    without_commas = f"replace({value}, ',', '')"
    return (
        f"CASE WHEN {without_commas} RLIKE {literal(NUMBER_PATTERN)} "
        f"THEN try_cast({without_commas} AS {NUMBER_TYPE}) END"
    )


def as_date(value: str) -> str:
    """Parse a valid date from 1900 to 2099 in M/D/YYYY, M/D/YY (as 20YY) or YYYY-MM-DD format."""
    return (
        f"CASE WHEN {value} RLIKE {literal(_MONTH_FIRST_PATTERN)} THEN {_parse_month_first_date(value)} "
        f"WHEN {value} RLIKE {literal(_ISO_DATE_PATTERN)} THEN try_cast({value} AS date) END"
    )


def as_strict_date(value: str) -> str:
    """Parse a valid M/D/YYYY date, the only format that a positional load accepts."""
    pattern = literal(_FULL_MONTH_FIRST_PATTERN)
    return (
        f"CASE WHEN {value} RLIKE {pattern} THEN {_parse_month_first_date(value)} END"
    )


def cast_field(name: str, value: str) -> str:
    """Parse ``value`` as the data type of the field ``name``."""
    if name in DATE_COLUMNS:
        return as_date(value)
    return as_number(value) if name in NUMBER_COLUMNS else as_text(value)


def mark_undecodable(value: str) -> str:
    """Replace each Unicode replacement character, which marks invalid UTF-8, with a caret."""
    return f"replace({value}, '\N{REPLACEMENT CHARACTER}', '^')"


def remove_character(value: str, character: str) -> str:
    """Remove every occurrence of ``character`` from ``value``."""
    return f"replace({value}, {literal(character)}, '')"


def _parse_month_first_date(value: str) -> str:
    year = f"lpad(substring_index({value}, '/', -1), 4, '20')"
    month_and_day = f"replace(substring_index({value}, '/', 2), '/', '-')"
    return f"try_cast(concat({year}, '-', {month_and_day}) AS date)"
