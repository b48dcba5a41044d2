"""End-to-end tests for batch job output, input validation and failure recovery."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from airledger.jobs.replay import replay_deliveries
from airledger.jobs.upsert import apply_delivery, upsert_deliveries
from airledger.jobs.warehouse import Warehouse
from airledger.layouts import SPOT_FIELDS
from airledger.plans.inputs import Inputs
from airledger.sources.deliveries import filter_by_delivery, list_deliveries
from airledger.storage.tables import VersionLog
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_before_commit,
    run_reference_query,
    to_sorted_tuples,
    write_csv,
)

FIRST = dt.date(2017, 9, 15)
SECOND = dt.date(2017, 9, 22)


def spot(omd_id, spot_date="9/14/2017", **overrides):
    defaults = {
        "spot_date": spot_date,
        "calendar_spotdate": spot_date,
        "imps_000": "2.5",
        "spot_rate": "1,000",
    }
    return {"omd_id": omd_id, **defaults, **overrides}


def get_current_version_folder(spark, path):
    return Path(path) / VersionLog(spark, path).current().folders[0]


def read_handoff_lines(warehouse, date, area="handoff"):
    files = sorted(Path(warehouse.path_for(area, date)).rglob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def folders(tables, tmp_path, warehouse):
    """Return refresh job arguments with one pending spot delivery and no attribution deliveries."""
    rows = [spot("a", spotlength="thirty"), spot("b"), spot("b")]
    write_csv(tmp_path / f"spots/spots {FIRST}.csv", SPOT_FIELDS[::-1], rows)
    (tmp_path / "lift").mkdir()
    legacy_dir = tables(legacy_spots=[{"net_spend": Decimal(7)}])
    return f"{tmp_path}/spots", f"{tmp_path}/lift", legacy_dir, warehouse.root


def test_resume_without_feed_preserves_existing_master(spark, empty, warehouse):
    warehouse.master.replace(spark.range(3))
    assert warehouse.resume(Inputs(spark, empty).legacy).count() == 3


def test_replay_does_not_revert_to_older_delivery(spark, tables, warehouse):
    newer_row = {"line_id": 1, "file_name": f"{SECOND}.csv", **spot("a", "9/21/2017")}
    older_row = {"line_id": 2, "file_name": f"{FIRST}.csv", **spot("b")}
    replay_deliveries(Inputs(spark, tables(spot_deliveries=[newer_row])), warehouse)
    journal_df = replay_deliveries(
        Inputs(spark, tables(spot_deliveries=[newer_row, older_row])), warehouse
    )
    columns = ("delivery_date", "approved", "loaded_delivery")
    assert to_sorted_tuples(journal_df, *columns) == [
        (FIRST, True, SECOND),
        (SECOND, True, SECOND),
    ]


def test_upsert_handles_late_and_duplicate_deliveries_and_recovers_from_crash(
    spark, awkward, warehouse
):
    deliveries_df = Inputs(spark, awkward).read("spot_deliveries")
    oldest, *_, latest = list_deliveries(deliveries_df)
    for delivery in (latest, oldest, latest):
        apply_delivery(
            filter_by_delivery(deliveries_df, delivery), delivery.date, warehouse
        )
    with crash_before_commit("tables/latest_spots", skip=1), pytest.raises(
        SimulatedCrash
    ):
        upsert_deliveries(deliveries_df, warehouse)
    assert_same_rows(
        upsert_deliveries(deliveries_df, warehouse),
        run_reference_query("spot_upsert", awkward),
    )
    assert (
        warehouse.findings(dt.date(2018, 3, 14), "spots_without_id").read().count() == 1
    )


def test_replay_and_upsert_ingest_late_arriving_file(spark, tables, warehouse):
    rows = [
        {"line_id": n, "file_name": f"{FIRST} part {n}.csv", **spot(f"id {n}")}
        for n in (1, 2)
    ]
    for delivered_rows in (rows[:1], rows, rows):
        inputs = Inputs(spark, tables(spot_deliveries=delivered_rows))
        assert to_sorted_tuples(replay_deliveries(inputs, warehouse), "row_count") == [
            (len(delivered_rows),)
        ]
        assert upsert_deliveries(
            inputs.read("spot_deliveries"), warehouse
        ).count() == len(delivered_rows)
    assert warehouse.master.versions.current().number == 2
