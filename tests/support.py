"""Helpers for building small source tables and for comparing results."""

import csv
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.definitions import get_definition
from airledger.sources.tables import SCHEMAS
from airledger.storage.tables import VersionLog

Rows = Sequence[Mapping[str, object]]


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def build_arrow_table(rows: Rows, ddl: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def numbered(rows_by_file: Mapping[str, Rows]) -> list[dict]:
    """Flatten delivery rows, adding ``file_name`` and an increasing, non-contiguous ``line_id``."""
    rows = [
        {**row, "file_name": name}
        for name, file_rows in rows_by_file.items()
        for row in file_rows
    ]
    return [{**row, "line_id": 10 + 3 * index} for index, row in enumerate(rows)]


def read_rows_by_file(folder: str, table_name: str) -> dict[str, list[dict]]:
    """Return a delivery table's rows grouped by ``file_name`` and ordered by ``line_id``."""
    rows_by_file = defaultdict(list)
    for row in (
        pq.read_table(Path(folder) / f"{table_name}.parquet")
        .sort_by("line_id")
        .to_pylist()
    ):
        rows_by_file[row["file_name"]].append(row)
    return rows_by_file


def write_csv(path: Path, header: Sequence[str], rows: Rows, **dialect) -> None:
    """Write a CSV file with a header. Rows must be keyed by lowercase column name."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, **{"lineterminator": "\n", **dialect})
        writer.writerow(header)
        writer.writerows([row.get(name.lower()) for name in header] for row in rows)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before_commit(path_end: str, skip: int = 0) -> Iterator[None]:
    """Simulate a crash between a table's write and commit, after allowing ``skip`` commits."""
    original_commit = VersionLog.commit
    attempts = count()

    def commit_or_crash(version_log, *args):
        if version_log.path.endswith(path_end) and next(attempts) >= skip:
            raise SimulatedCrash(version_log.path)
        return original_commit(version_log, *args)

    with patch.object(VersionLog, "commit", commit_or_crash):
        yield


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def run_reference_query(name: str, folder: str) -> pa.Table:
    """Run the reference SQL definition ``name`` and return its result."""
    return run_sql(get_definition(name), folder)


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    selected = table.select(columns) if columns else table
    return sort_nulls_first(zip(*(column.to_pylist() for column in selected.columns)))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding error in doubles."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name for f in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *sort_columns),
        to_sorted_tuples(expected, *sort_columns),
    ):
        if actual_row != expected_row:
            mismatches = {
                name: (a, b)
                for name, a, b in zip(sort_columns, actual_row, expected_row)
                if not _values_match(a, b)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def assert_numbered_by_date(table: pa.Table) -> None:
    """Assert that ``row_number`` runs from 1 to N in ascending ``spot_date`` order, nulls last."""
    sorted_rows = to_sorted_tuples(table, "row_number", "spot_date")
    assert [row_number for row_number, _ in sorted_rows] == list(
        range(1, len(sorted_rows) + 1)
    )
    date_keys = [(date is None, date) for _, date in sorted_rows]
    assert date_keys == sorted(date_keys)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
