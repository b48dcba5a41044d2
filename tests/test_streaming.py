"""Test that streaming results match batch results regardless of arrival order or failures."""

import datetime as dt
import gzip
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.layouts import SPOT_FIELDS
from airledger.operators import star
from airledger.sources.tables import SCHEMAS
from airledger.streaming import queries
from airledger.streaming.arrivals import (
    read_current_snapshot,
    get_file_statuses,
    read_ingest_errors,
    start_ingest,
)
from airledger.streaming.runs import StreamRun, read_candidate_rows
from tests.support import (
    build_arrow_table,
    to_sorted_tuples,
    write_csv,
)

STREAMED_TABLES = {
    "stream_delivery_checks": ["spot_deliveries"],
    "stream_attribution_join": ["spot_deliveries", "attribution_deliveries"],
    "stream_weekly_spend": ["spot_deliveries"],
    "stream_hourly_visits": ["fact_visits"],
    "stream_monthly_costs": ["fact_subscription", "fact_netsales"],
}


def arrivals(
    source_dir: str, target_dir: Path, streamed_tables: list[str], num_batches: int
):
    """Symlink static tables and write a random batch of each streamed table before each yield."""
    target_dir.mkdir()
    shuffled = {}
    for path in Path(source_dir).iterdir():
        if path.stem in streamed_tables:
            table = pq.read_table(path)
            shuffled[path.name] = table.take(
                random.Random(1).sample(range(len(table)), len(table))
            )
            (target_dir / path.name).mkdir()
        else:
            (target_dir / path.name).symlink_to(path)
    for batch_id in range(num_batches):
        for name, table in shuffled.items():
            pq.write_table(
                table[batch_id::num_batches], target_dir / name / f"{batch_id}.parquet"
            )
        yield batch_id


def test_weekly_spend_drops_weeks_from_superseded_delivery(spark, tables):
    older = {
        "line_id": 1,
        "file_name": "2018-01-05.csv",
        "calendar_spotdate": "1/2/2018",
    }
    newer = {
        "line_id": 2,
        "file_name": "2018-01-12.csv",
        "calendar_spotdate": "1/2/2016",
    }
    assert queries.stream_weekly_spend(
        spark, tables(spot_deliveries=[older, newer])
    ).isEmpty()


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    run = StreamRun(spark, f"{tmp_path}/state")

    def write_spot_file(name, *rates):
        rows = [{"spot_rate": rate, "program_aired": "two\nlines"} for rate in rates]
        write_csv(tmp_path / "in" / name, SPOT_FIELDS, rows)

    def ingest():
        start_ingest(f"{tmp_path}/in", run).awaitTermination()
        return to_sorted_tuples(
            get_file_statuses(run), "file_name", "row_count", "spend", "status"
        )

    write_spot_file("new 2018-01-12.csv", "1,000", "x")
    assert ingest() == [("new 2018-01-12.csv", 2, 1000, "current")]

    write_spot_file("late 2018-01-05.csv", "5")
    os.utime(tmp_path / "in/late 2018-01-05.csv", (86_400, 86_400))
    write_spot_file("draft.csv", "NA")
    expected = [
        ("draft.csv", 1, None, "undated"),
        ("late 2018-01-05.csv", 1, 5, "superseded"),
        ("new 2018-01-12.csv", 2, 1000, "current"),
    ]
    assert ingest() == expected
    assert ingest() == expected
    assert to_sorted_tuples(read_current_snapshot(run), "spot_rate") == [
        (None,),
        (1000,),
    ]


def test_ingest_fails_on_header_mismatch(spark, tmp_path):
    write_csv(tmp_path / "in/2018-01-12.csv", SPOT_FIELDS[::-1], [{"spot_rate": "1"}])
    with pytest.raises(StreamingQueryException, match="2018-01-12.csv"):
        start_ingest(
            f"{tmp_path}/in", StreamRun(spark, f"{tmp_path}/state")
        ).awaitTermination()


def test_ingest_splits_files_of_any_name_and_reports_malformed_lines(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1500")
    # The malformed title is synthetic test data.
    csv_path = tmp_path / "in/_late 2018-01-12T10:30.csv"
    write_csv(
        csv_path,
        SPOT_FIELDS,
        [{"creative_title": f"title {n};"} for n in range(100)],
        lineterminator="\r",
    )
    (tmp_path / "in/.packed.csv.gz").write_bytes(gzip.compress(csv_path.read_bytes()))
    csv_path.write_bytes(csv_path.read_bytes().replace(b"title 9;", b'"Big sale'))
    run = StreamRun(spark, f"{tmp_path}/state")
    start_ingest(f"{tmp_path}/in", run).awaitTermination()
    row_counts = to_sorted_tuples(get_file_statuses(run), "file_name", "row_count")
    assert row_counts == [(".packed.csv", 100), (csv_path.name, 99)]
    assert to_sorted_tuples(read_ingest_errors(run), "file_name", "reason") == [
        (csv_path.name, "broken quoting")
    ]
    assert (
        len(list((tmp_path / "state/records/delivery=2018-01-12").glob("*.parquet")))
        > 3
    )


def test_micro_batch_processes_only_affected_rows_and_hours(spark, tmp_path):
    hours = [dt.datetime(2018, 1, 1) + dt.timedelta(hours=hour) for hour in range(500)]
    visits = [
        {"servertimemst": hour, "spidervisit": 0, "visitnumber": 1} for hour in hours
    ]
    input_dir = tmp_path / "fact_visits.parquet"
    run = StreamRun(spark, f"{tmp_path}/state")
    input_dir.mkdir()
    for batch_id, rows in enumerate(
        (visits, [visits[3], visits[7] | {"visitorid": 1}])
    ):
        pq.write_table(
            build_arrow_table(rows, SCHEMAS["fact_visits"]),
            input_dir / f"{batch_id}.parquet",
        )
        result_df = queries.stream_hourly_visits(spark, str(tmp_path), run)
    assert to_sorted_tuples(result_df, "hour_of", "visits") == [
        (hour, 1 + (hour == hours[7])) for hour in hours
    ]
    assert to_sorted_tuples(run.result.last_written(), "hour_of", "visits") == [
        (hours[7], 2)
    ]
    seen_table = run.table("seen_visits", ["month_of"])
    assert (
        read_candidate_rows(
            seen_table, seen_table.last_written(), ["servertimemst"]
        ).count()
        == 2
    )


def test_stream_leaves_caller_session_config_unchanged(spark, sample):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    queries.stream_weekly_spend(session, sample)
    assert session.conf.getAll == original_conf


def test_sales_are_aggregated_before_large_dimension_join(
    spark, tables, as_if_large, monkeypatch
):
    join_input_counts = []
    original_match = star._match

    def match_spy(df, *args):
        join_input_counts.append(df.count())
        return original_match(df, *args)

    monkeypatch.setattr(star, "_match", match_spy)
    sale = {
        "ordercreatedate": dt.datetime(2018, 1, 1),
        "siteid": 3713,
        "promotionid": 1,
    }
    queries.stream_monthly_costs(spark, tables(fact_netsales=[sale] * 1_000))
    assert max(join_input_counts) == 1
