"""Operators for conforming DataFrames to a common schema."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from airledger.functions.sql_text import quoted
from airledger.functions.values import cast_field, remove_character
from airledger.layouts import type_of


def conform(
    df: DataFrame,
    layout: Sequence[str],
    renames: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the ``layout`` columns by name, filling missing columns with typed nulls.

    ``renames`` maps source names to layout names. The ``keep`` columns are appended unchanged.
    """
    source_columns = {
        (renames or {}).get(name, name): quoted(name) for name in df.columns
    }
    cast_exprs = [
        f"cast({source_columns.get(name, 'NULL')} AS {type_of(name)}) AS {quoted(name)}"
        for name in layout
    ]
    return df.selectExpr(*cast_exprs, *map(quoted, keep))


def transform_columns(
    df: DataFrame, columns: Iterable[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Replace each of ``columns`` with the SQL from ``build_expr(name)``, keeping column order."""
    target_columns = set(columns)
    input_columns = df.columns
    if missing := target_columns.difference(input_columns):
        raise ValueError(f"The input lacks the columns {', '.join(sorted(missing))}")
    return df.selectExpr(
        *(
            (
                f"{build_expr(name)} AS {quoted(name)}"
                if name in target_columns
                else quoted(name)
            )
            for name in input_columns
        )
    )


def cast_fields(raw_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Cast raw string fields to their declared types; missing and malformed values become null."""
    return transform_columns(
        raw_df, fields, lambda name: cast_field(name, quoted(name))
    )


def remove_character_from_columns(
    df: DataFrame, columns: Iterable[str], character: str
) -> DataFrame:
    """Remove ``character`` from the strings in ``columns``."""
    return transform_columns(
        df, columns, lambda name: remove_character(quoted(name), character)
    )


def truncate_to_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate strings to the target table's column widths, in characters."""
    return transform_columns(
        df, widths, lambda name: f"substring({quoted(name)}, 1, {widths[name]})"
    )
