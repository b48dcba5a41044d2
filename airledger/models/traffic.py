"""Site traffic models: crawler detection and visit forecasting."""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import with_row_counts
from airledger.functions.periods import air_time, hour_start
from airledger.models.effects import FeatureSpec, with_predicted_probability
from airledger.storage.scratch import checkpointed

SCORING_START_DATE = dt.date(2018, 1, 1)
FORECAST_START_DATE = dt.date(2018, 5, 28)

CRAWLER_FEATURES = FeatureSpec(
    levels=("bouncedvisit", "visittraffictype"), texts=("useragentstring",)
)

# Half-life of the exponential decay applied to training sample weights.
_HALF_LIFE_DAYS = 90
# Response to a spot is centred about this long after it starts.
_RESPONSE_DELAY = "INTERVAL 2 MINUTES"


def score_crawlers(
    visits: DataFrame, cutoff: dt.date = SCORING_START_DATE
) -> DataFrame:
    """Predict the crawler probability of visits from ``cutoff`` on, training on earlier visits."""
    train_df = visits.filter(
        f"servertimemst < DATE '{cutoff}' AND spidervisit IN (0, 1)"
    )
    scoring_df = visits.filter(f"servertimemst >= DATE '{cutoff}'")
    scored = with_predicted_probability(
        scoring_df, "spider_score", train_df, "spidervisit = 1", CRAWLER_FEATURES
    )
    output_columns = ("servertimemst", "visitorid", "useragentstring", "spidervisit")
    return scored.select(*output_columns, "spider_score")


def forecast_visits(
    visits: DataFrame,
    master: DataFrame,
    start_date: dt.date = FORECAST_START_DATE,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast hourly visits for ``horizon_days`` from ``start_date``, alongside any actuals.

    Visits are modelled as weekly seasonality plus a response to the audience booked in each hour.
    The model is trained only on earlier visits, with recent hours weighted most heavily.
    """
    hourly = checkpointed(
        _hourly_series(visits, master, start_date, horizon_days)
    ).withColumns(
        {
            "features": _hour_features(),
            "weight": F.pow(
                0.5,
                F.date_diff(F.lit(start_date), F.to_date("hour_of")) / _HALF_LIFE_DAYS,
            ),
        }
    )
    train_df = hourly.filter(f"hour_of < DATE '{start_date}' AND weight > 0")
    forecast_df = hourly.filter(f"hour_of >= DATE '{start_date}'")
    if train_df.isEmpty():
        return forecast_df.selectExpr("hour_of", "visits", "0D AS predicted_visits")
    # The light regularisation only handles features that are collinear in a short history.
    model = LinearRegression(
        labelCol="visits", weightCol="weight", regParam=1e-6, solver="normal"
    )
    predictions = model.fit(train_df).transform(forecast_df)
    return predictions.selectExpr(
        "hour_of", "visits", "greatest(prediction, 0) AS predicted_visits"
    )


def _hourly_series(
    visits: DataFrame, master: DataFrame, start_date: dt.date, horizon_days: int
) -> DataFrame:
    """Return hourly visits and booked audience for the horizon and for earlier days with visits.

    Earlier days with no visits are treated as outages and excluded.
    """
    hourly_visits = (
        visits.filter(f"servertimemst < date_add(DATE '{start_date}', {horizon_days})")
        .groupBy(hour_start("servertimemst").alias("hour_of"))
        .agg(F.expr("count(*) AS visits"))
    )
    hourly_audience = (
        with_row_counts(master)
        .withColumn("peak", air_time() + F.expr(_RESPONSE_DELAY))
        .groupBy(hour_start("peak").alias("hour_of"))
        .agg(F.expr("double(sum(greatest(imps_000, 0) * copies)) AS audience"))
    )
    forecast_days = visits.sparkSession.range(horizon_days, numPartitions=1).selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS day"
    )
    return (
        forecast_days.union(hourly_visits.selectExpr("date(hour_of)"))
        .distinct()
        .selectExpr("day", "explode(sequence(0, 23)) AS hour")
        .selectExpr("cast(day AS timestamp_ntz) + make_dt_interval(0, hour) AS hour_of")
        .join(hourly_visits, "hour_of", "left")
        .join(hourly_audience, "hour_of", "left")
        .fillna(0)
    )


def _hour_features() -> Column:
    """Build a vector of audience, one-hot hour (weekday or weekend) and one-hot day of week."""
    slot_expr = "hour(hour_of) + if(weekday(hour_of) >= 5, 24, 0)"
    hour_dummies = (f"double({slot_expr} = {value})" for value in range(48))
    weekday_dummies = (f"double(weekday(hour_of) = {value})" for value in range(7))
    return array_to_vector(
        F.expr(f"array({', '.join(['audience', *hour_dummies, *weekday_dummies])})")
    )
