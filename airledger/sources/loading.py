"""Load CSV files and raw lines into typed rows, quarantining rejected input."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.layouts import EARLY_FIELDS, SPOT_FIELDS
from airledger.operators.conform import cast_fields
from airledger.operators.joins import null_safe_anti_join, lookup_join
from airledger.operators.numbering import number_by_id
from airledger.sources.csv_files import read_files
from airledger.sources.csv_splits import PLACE_BITS
from airledger.sources.deliveries import delivery_date
from airledger.sources.raw_lines import parse_by_header, parse_by_position
from airledger.storage.scratch import checkpointed
from airledger.storage.tables import VersionedTable

logger = logging.getLogger(__name__)


def parse_spot_lines(
    lines: DataFrame, quarantine: VersionedTable, fields: Sequence[str] = EARLY_FIELDS
) -> DataFrame:
    """Parse ``lines`` into typed records by header, appending malformed lines to ``quarantine``."""
    parsed = parse_by_header(lines, fields)
    quarantine.append(parsed.rejects)
    return cast_fields(parsed.records, fields)


def bulk_load(
    lines: DataFrame,
    table: VersionedTable,
    quarantine: VersionedTable,
    fields: Sequence[str] = EARLY_FIELDS,
) -> DataFrame:
    """Append files to ``table`` by column position and return the updated table.

    A file with any malformed line is rejected entirely, and its malformed lines are recorded once
    in ``quarantine``. File names already in the table are skipped, so the load is idempotent.
    """
    if table.exists():
        lines = _exclude_files(lines, table.read())
    parsed = parse_by_position(lines, fields)
    rejects = checkpointed(parsed.rejects)
    existing_rejects = quarantine.read() if quarantine.exists() else rejects.limit(0)
    quarantine.append(
        null_safe_anti_join(
            rejects, existing_rejects, ["file_name", "reason", "line_text"]
        )
    )
    return table.append(
        _exclude_files(parsed.records, rejects).select("file_name", *fields)
    )


def load_spot_files(
    spark: SparkSession, input_dir: str, quarantine: VersionedTable
) -> DataFrame:
    """Load plain or compressed spot files from ``input_dir`` as typed records, numbered per file.

    ``quarantine`` is overwritten with any malformed lines, corrupt archives and files missing a
    required column.
    """
    read_result = read_files(spark, input_dir, SPOT_FIELDS)
    quarantine.replace(read_result.faults)
    if read_result.fault_count:
        logger.warning(
            "%d lines or files are set aside in %s",
            read_result.fault_count,
            quarantine.path,
        )
    records = read_result.records.withColumn(
        "file_rank", F.shiftright("line_id", PLACE_BITS)
    )
    numbered = number_by_id(records, "line_id", "record_number", within=["file_rank"])
    columns = (
        "file_name",
        delivery_date().alias("delivery_date"),
        "record_number",
        *SPOT_FIELDS,
    )
    return cast_fields(numbered.select(*columns), SPOT_FIELDS)


def _exclude_files(lines: DataFrame, excluded_files: DataFrame) -> DataFrame:
    file_names = excluded_files.select(
        "file_name", F.lit(True).alias("unwanted")
    ).distinct()
    flagged_lines = lookup_join(
        lines, file_names, ["file_name"], "left", spread="line_id"
    )
    return flagged_lines.filter("unwanted IS NULL").drop("unwanted")
