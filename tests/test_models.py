"""Model tests for held-out accuracy, temporal data leakage and recovery of simulated effects."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from airledger.catalog import discover_queries
from airledger.models.lift_factors import fit_margins
from airledger.models.media_mix import plan_budget
from airledger.models.orders import StudyPeriod
from airledger.models.solvers import nonnegative_least_squares
from airledger.models.spots import forecast_audience, predict_lift, predict_outliers
from airledger.models.traffic import FORECAST_START_DATE, SCORING_START_DATE
from airledger.plans.inputs import Inputs
from tests.support import run_reference_query, numbered, to_sorted_tuples

SPOT_MODEL_LABELS = {
    "lift_model": "lift",
    "outlier_classifier": "is_outlier",
    "audience_forecast": "actual_imps",
}
# Each model's main output column and its upper bound.
MODEL_OUTPUTS = {
    "lift_model": ("predicted_lift", 1e300),
    "outlier_classifier": ("outlier_score", 1),
    "audience_forecast": ("predicted_imps", 1e300),
    "spider_classifier": ("spider_score", 1),
    "visit_forecast": ("predicted_visits", 1e300),
    "program_segments": ("segment", 5),
    "lift_factor_fit": ("fitted_lift", 1e300),
    "media_mix_budget": ("proposed_spend", 1e300),
    "overlapping_spot_lift": ("estimated_lift", 1e300),
}


def run_model_query(spark, name, data_dir) -> pd.DataFrame:
    return discover_queries("models")[name](spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def on_sample(spark, sample):
    cache = {}

    def get_result(name):
        if name not in cache:
            cache[name] = run_model_query(spark, name, sample)
        return cache[name]

    return get_result


@pytest.fixture
def observed_session(spark):
    """Return a session that has collected ``Observation`` metrics, as load and handoff jobs do."""
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    return session


@pytest.fixture
def altered_sample(sample, tmp_path):
    """Return a factory that copies the sample data, applying ``transform`` to one table's rows."""

    def build_sample(table_name, transform):
        path = f"{tmp_path}/copy/{table_name}.parquet"
        (tmp_path / "copy").mkdir()
        for source in Path(sample).iterdir():
            if source.stem != table_name:
                (tmp_path / "copy" / source.name).symlink_to(source)
        table = pq.read_table(f"{sample}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(map(transform, table.to_pylist())), table.schema),
            path,
        )
        return f"{tmp_path}/copy"

    return build_sample


def mean_absolute_error(actual, predicted) -> float:
    return np.abs(np.asarray(actual, float) - np.asarray(predicted, float)).mean()


def compute_roc_auc(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, bool)
    mean_rank = scores.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def rake_brute_force(cells: pd.DataFrame, factors) -> np.ndarray:
    """Compute a reference fit by raking: repeatedly rescale to each factor's marginal totals."""
    lift = cells.lift.to_numpy(float)
    fitted = cells.imps.to_numpy(float)
    factor_codes = [pd.factorize(cells[factor])[0] for factor in factors]
    for codes in factor_codes * 3000:
        fitted = fitted * (np.bincount(codes, lift) / np.bincount(codes, fitted))[codes]
    return fitted


@pytest.mark.parametrize("name", MODEL_OUTPUTS)
def test_outputs_are_in_range_on_edge_case_and_empty_tables(
    spark, awkward, empty, name
):
    column, upper_bound = MODEL_OUTPUTS[name]
    outputs = run_model_query(spark, name, awkward)[column]
    assert len(outputs) > 0
    assert outputs.between(0, upper_bound).all()
    assert list(run_model_query(spark, name, empty)[column]) == [0] * (
        672 if name == "visit_forecast" else 0
    )


@pytest.mark.parametrize(("name", "label"), SPOT_MODEL_LABELS.items())
def test_spot_labels_and_splits_match_reference_query(on_sample, sample, name, label):
    expected = (
        run_reference_query("spot_labels", sample)
        .to_pandas()
        .set_index("line_id")
        .sort_index()
    )
    if name == "audience_forecast":
        expected = expected[expected.booked_imps.astype(float) > 0]
    actual = on_sample(name).set_index("line_id").sort_index()
    pd.testing.assert_series_equal(actual[label], expected[label])
    expected_splits = expected.side.where(expected[label].notna()).fillna("score")
    assert list(actual.split_name) == list(expected_splits)


def test_lift_model_outperforms_median_baseline(on_sample):
    train_df, test_df = (
        on_sample("lift_model").query(f"split_name == '{split}'")
        for split in ("train", "test")
    )
    baseline_mae = mean_absolute_error(test_df.lift, train_df.lift.median())
    assert (
        mean_absolute_error(test_df.lift, test_df.predicted_lift) < 0.45 * baseline_mae
    )


def test_audience_forecast_outperforms_booked_impressions_baseline(on_sample):
    test_df = on_sample("audience_forecast").query("split_name == 'test'")
    baseline_mae = mean_absolute_error(test_df.actual_imps, test_df.booked_imps)
    assert (
        mean_absolute_error(test_df.actual_imps, test_df.predicted_imps)
        < 0.5 * baseline_mae
    )


def test_outlier_classifier_exceeds_auc_threshold(on_sample):
    test_df = on_sample("outlier_classifier").query("split_name == 'test'")
    assert compute_roc_auc(test_df.is_outlier, test_df.outlier_score) > 0.75


def test_selected_features_generalize_to_validation_split_of_training_period(
    spark, sample
):
    spots_df, attribution_df = Inputs(spark, sample).spots_and_attribution
    spots_df, cutoff = spots_df.where("calendar_spotdate < '2018-01-01'"), dt.date(
        2017, 9, 1
    )
    lift_df, audience_df, outliers_df = (
        scored_df.where("split_name = 'test'").toArrow().to_pandas()
        for scored_df in (
            predict_lift(spots_df, attribution_df, cutoff),
            forecast_audience(spots_df, cutoff),
            predict_outliers(spots_df, attribution_df, cutoff),
        )
    )
    lift_baseline_mae = mean_absolute_error(lift_df.lift, lift_df.lift.median())
    assert (
        mean_absolute_error(lift_df.lift, lift_df.predicted_lift)
        < 0.55 * lift_baseline_mae
    )
    audience_baseline_mae = mean_absolute_error(
        audience_df.actual_imps, audience_df.booked_imps
    )
    assert (
        mean_absolute_error(audience_df.actual_imps, audience_df.predicted_imps)
        < 0.7 * audience_baseline_mae
    )
    assert compute_roc_auc(outliers_df.is_outlier, outliers_df.outlier_score) > 0.7


def test_spider_classifier_exceeds_auc_threshold(on_sample):
    labeled_df = on_sample("spider_classifier").query("spidervisit in (0, 1)")
    assert compute_roc_auc(labeled_df.spidervisit, labeled_df.spider_score) > 0.95


def test_visit_forecast_outperforms_four_week_lag_baseline(on_sample, sample):
    visits_df = pd.read_parquet(f"{sample}/fact_visits.parquet")
    timestamps = visits_df.query("siteid == 3713 and spidervisit == 0").servertimemst
    hourly_counts = timestamps.dt.floor("h").value_counts()
    forecast_df = on_sample("visit_forecast")
    baseline = hourly_counts.reindex(
        forecast_df.hour_of - pd.Timedelta(days=28), fill_value=0
    )
    assert list(forecast_df.visits) == list(
        hourly_counts.reindex(forecast_df.hour_of, fill_value=0)
    )
    errors = [
        mean_absolute_error(forecast_df.visits, predicted)
        for predicted in (forecast_df.predicted_visits, baseline)
    ]
    assert errors[0] < 0.8 * errors[1]


@pytest.mark.parametrize(
    "name", [*SPOT_MODEL_LABELS, "spider_classifier", "visit_forecast"]
)
def test_held_out_labels_do_not_affect_predictions(
    spark, sample, on_sample, altered_sample, name
):
    key_column = "line_id" if name == "audience_forecast" else "omd_id"
    spots = to_sorted_tuples(
        run_reference_query("newest_spots", sample), key_column, "calendar_spotdate"
    )
    training_keys = {
        key for key, spot_date in spots if spot_date and spot_date.year < 2018
    }

    def relabel_spot(row):
        labels = {
            "lift_total": "7",
            "imps_000_actual_c3": "7",
            "outlier": "NY"[row["line_id"] % 2],
        }
        return row if row[key_column] in training_keys else row | labels

    def relabel_visit(row):
        holdout_start = (
            SCORING_START_DATE if name == "spider_classifier" else FORECAST_START_DATE
        )
        is_held_out = (
            row["servertimemst"] and row["servertimemst"].date() >= holdout_start
        )
        return row | {"spidervisit": 1} if is_held_out else row

    if name in SPOT_MODEL_LABELS:
        table_name = (
            "spot_deliveries"
            if name == "audience_forecast"
            else "attribution_deliveries"
        )
        data_dir = altered_sample(table_name, relabel_spot)
    else:
        data_dir = altered_sample("fact_visits", relabel_visit)
    column, _ = MODEL_OUTPUTS[name]
    before, after = (
        df.sort_values([df.columns[0], column])[column]
        for df in (on_sample(name), run_model_query(spark, name, data_dir))
    )
    np.testing.assert_allclose(after, before, rtol=1e-7)


def test_lift_factors_match_reference_with_confounded_levels(frame):
    cells_df = frame(
        "a string, b string, imps double, lift double",
        [
            ("p", "x", 10, 4),
            ("p", "y", 20, 9),
            ("q", "x", 12, 2),
            ("q", "y", 20, 5),
            ("r", "z", 3, 8),
        ],
    )
    fitted_df = fit_margins(cells_df, ["a", "b"]).toPandas()
    np.testing.assert_allclose(
        fitted_df.fitted_lift, rake_brute_force(fitted_df, "ab"), rtol=1e-7
    )


def test_lift_factors_match_reference_with_high_cardinality(frame):
    rng = np.random.default_rng(1)
    rows = [
        (f"n{n}", b, *rng.uniform(1, 9, 2))
        for n in range(3_000)
        for b in "xyz"[n % 2 :]
    ]
    fitted_df = fit_margins(
        frame("a string, b string, imps double, lift double", rows), "ab"
    ).toPandas()
    np.testing.assert_allclose(
        fitted_df.fitted_lift, rake_brute_force(fitted_df, "ab"), rtol=1e-7
    )


def test_spots_with_nonpositive_lift_lower_network_prediction(spark, tables):
    lifts = [
        ("Steady", "8"),
        ("Steady", "8"),
        ("Mixed", "8"),
        ("Mixed", "0"),
        ("Mixed", "-1"),
    ] * 20
    rows = numbered(
        {
            "2018-01-12.csv": [
                {
                    "omd_id": str(n),
                    "uniform_network": network,
                    "calendar_spotdate": "1/2/2017",
                }
                | {"imps_000": "10", "lift_total": lift, "outlier": "N"}
                for n, (network, lift) in enumerate(lifts)
            ]
        }
    )
    data_dir = tables(spot_deliveries=rows, attribution_deliveries=rows)
    steady_lift, _, mixed_lift, *_ = (
        run_model_query(spark, "lift_model", data_dir)
        .sort_values("line_id")
        .predicted_lift
    )
    assert mixed_lift < steady_lift / 2


def test_nonnegative_least_squares_reaches_optimum_with_collinear_features():
    rng = np.random.default_rng(0)
    design = rng.normal(size=(40, 8)) @ rng.uniform(size=(8, 60))
    gram = design.T @ design
    moments = design.T @ (design[:, :3].sum(axis=1) + rng.normal(size=40))
    solution = nonnegative_least_squares(gram, moments)
    neg_gradient = moments - gram @ solution
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient @ solution) < 1e-5
    )


def test_order_coefficients_are_null_when_message_spend_is_collinear(spark, tables):
    legacy_rows = [
        {
            "calendar_spotdate": dt.date(2017, 1, day),
            "message": message,
            "net_spend": Decimal(cost),
        }
        for day, message, cost in [(1, "ACOM", 100), (1, "DNA", 300), (9, "DUAL", 50)]
    ]
    coefficients = run_model_query(
        spark, "order_response_model", tables(legacy_spots=legacy_rows)
    ).coefficient
    assert list(coefficients.isna()) == [True] * 12


def test_media_mix_reallocates_budget_to_effective_network(frame):
    rng = np.random.default_rng(5)
    period = StudyPeriod(dt.date(2016, 1, 1), dt.date(2017, 12, 31))
    days = period.dates()
    spend = {
        name: rng.choice([0, 0, 500, 1000, 3000], period.days)
        for name in ("Works", "Idle")
    }
    adstock = pd.Series(spend["Works"]).ewm(alpha=0.5, adjust=False).mean().to_numpy()
    tv_orders = 0.1 * adstock / (1 + adstock / 1500)
    orders_df = frame(
        "calendar_day date, orders bigint", zip(days, rng.poisson(40 + tv_orders))
    )
    master_df = frame(
        "uniform_network string, daypart string, calendar_spotdate date, net_rate decimal(15,5)",
        [
            (name, None, day, Decimal(int(x)))
            for name in spend
            for day, x in zip(days, spend[name])
        ],
    )

    budget_df = plan_budget(master_df, orders_df, budget_change=0.1).toPandas()
    ineffective, effective = budget_df.sort_values("uniform_network").itertuples()
    assert budget_df.proposed_spend.sum() == pytest.approx(
        1.1 * budget_df.recent_spend.sum()
    )
    assert ineffective.proposed_spend == pytest.approx(ineffective.recent_spend / 2)
    assert effective.recent_orders == pytest.approx(tv_orders[-91:].sum(), rel=0.15)
    assert ineffective.recent_orders < 0.1 * effective.recent_orders
    assert effective.carryover == pytest.approx(0.5, abs=0.1)
    assert 0.4 < effective.elasticity < 0.75


def test_media_mix_detects_strong_effect_of_low_spend_network(
    frame, caplog, monkeypatch
):
    monkeypatch.setattr("airledger.models.media_mix._POOLS_PER_FETCH", 2)
    rng = np.random.default_rng(6)
    days = StudyPeriod(dt.date(2016, 1, 1), dt.date(2017, 12, 31)).dates()
    spend_scales = {"Tiny": 50} | {f"Large {n}": 2_000 for n in range(5)}
    spend = {
        name: scale * rng.choice([0, 0, 1, 2, 6], len(days))
        for name, scale in spend_scales.items()
    }
    tv_orders = (
        0.2 * pd.Series(spend["Tiny"]).ewm(alpha=0.8, adjust=False).mean().to_numpy()
    )
    orders_df = frame(
        "calendar_day date, orders bigint", zip(days, rng.poisson(60 + tv_orders))
    )
    master_df = frame(
        "uniform_network string, daypart string, calendar_spotdate date, net_rate decimal(15,5)",
        [
            (name, "Prime", day, Decimal(int(x)))
            for name in spend
            for day, x in zip(days, spend[name])
        ],
    )
    tiny_network = (
        plan_budget(master_df, orders_df).where("uniform_network = 'Tiny'").first()
    )
    assert tiny_network.recent_orders == pytest.approx(tv_orders[-91:].sum(), rel=0.25)
    assert tiny_network.proposed_spend == pytest.approx(2 * tiny_network.recent_spend)

    assert plan_budget(
        master_df, orders_df.where("calendar_day < '2016-03-01'")
    ).count() == len(spend_scales)
    assert "under two quarters" in caplog.text


def test_recovers_individual_lift_of_overlapping_spots(spark, tables):
    rng = np.random.default_rng(2)
    start = dt.datetime(2018, 1, 7, 4)
    n_minutes = 40 * 60
    # Spots air in pairs two minutes apart; one pair spans a week boundary.
    air_minutes = [
        minute
        for first in range(59, n_minutes - 60, 60)
        for minute in (first, first + 2)
    ]
    true_lift = rng.choice([100, 400], len(air_minutes))
    incremental_visits = np.convolve(
        np.bincount(air_minutes, true_lift, n_minutes), [0.4, 0.3, 0.2, 0.1]
    )[:n_minutes]
    visit_counts = rng.poisson(5 + incremental_visits)
    timestamps = [start + dt.timedelta(minutes=minute) for minute in range(n_minutes)]
    data_dir = tables(
        spot_deliveries=numbered(
            {
                "2018-01-12.csv": [
                    {
                        "calendar_spotdate": f"{timestamps[m]:%Y-%m-%d}",
                        "spot_starttime": f"{timestamps[m]:%H:%M:%S}",
                    }
                    for m in air_minutes
                ]
            }
        ),
        fact_visits=[
            {"servertimemst": timestamp, "siteid": 3713, "spidervisit": 0}
            for timestamp in np.repeat(timestamps, visit_counts)
        ],
    )

    spots_df = run_model_query(spark, "overlapping_spot_lift", data_dir).sort_values(
        "line_id"
    )
    assert set(spots_df.overlapping_spots) == {1}
    assert spots_df.estimated_lift.sum() == pytest.approx(true_lift.sum(), rel=0.05)
    even_split_mae = mean_absolute_error(true_lift, spots_df.typical_lift)
    assert (
        mean_absolute_error(true_lift, spots_df.estimated_lift) < 0.2 * even_split_mae
    )


def test_outlier_classifier_runs_in_session_with_observed_metrics(
    observed_session, tables
):
    spots = [
        {"omd_id": str(n), "calendar_spotdate": "9/14/2017", "daypart": daypart}
        for n, daypart in enumerate(["Prime", "Daytime"] * 20 + [None])
    ]
    labels = [{"omd_id": str(n), "outlier": label} for n, label in enumerate("YN" * 20)]
    data_dir = tables(
        spot_deliveries=numbered({"2017-09-15.csv": spots}),
        attribution_deliveries=numbered({"2017-09-15.csv": labels}),
    )
    scores_df = run_model_query(
        observed_session, "outlier_classifier", data_dir
    ).sort_values("line_id")
    assert list(scores_df.outlier_score) == pytest.approx(
        [0.894, 0.106] * 20 + [0.5], abs=1e-3
    )


def test_spider_classifier_runs_in_session_with_observed_metrics(
    observed_session, tables
):
    # The user agent strings are synthetic.
    training_time = dt.datetime(2017, 9, 14)
    scoring_time = dt.datetime(2018, 2, 1)
    training_rows = [
        {
            "servertimemst": training_time,
            "useragentstring": user_agent,
            "spidervisit": label,
        }
        for user_agent, label in [("crawler", 1), ("browser", 0)] * 20
    ]
    scoring_rows = [
        {"servertimemst": scoring_time, "useragentstring": user_agent, "visitorid": n}
        for n, user_agent in enumerate(["crawler", "browser", "unseen", None])
    ]
    scores_df = run_model_query(
        observed_session,
        "spider_classifier",
        tables(fact_visits=training_rows + scoring_rows),
    )
    expected = pytest.approx([0.894, 0.106, 0.5, 0.5], abs=1e-3)
    assert list(scores_df.sort_values("visitorid").spider_score) == expected
