"""Forecast daily sightings from seasonality and lagged flare counts."""

from datetime import timedelta
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.functions.dates import date_literal
from flaresight.plans.series import explode_date_shifts
from flaresight.schemas import MONTHS
from flaresight.sources.scratch import materialize

LOOKBACK_DAYS = 7
HOLDOUT_DAYS = 365
L2_PENALTY = 0.01


def build_forecast_features(
    daily_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return daily ``n_posts`` and an ``inputs`` vector of lagged log flare counts and one-hot month."""
    lag_features = {
        f"{count_col}_{lag}": F.log1p(
            F.sum(F.when(F.col("shift") == lag, F.col(count_col)).otherwise(0))
        )
        for count_col, lag in product(
            ("n_flares", "n_strong"), range(1, lookback_days + 1)
        )
    }
    month_features = {
        f"month_{m}": (F.month("calendar_date") == m).cast("double") for m in MONTHS
    }
    same_day_posts = F.max(F.when(F.col("shift") == 0, F.col("n_posts")))
    features_df = (
        explode_date_shifts(daily_df, range(lookback_days + 1))
        .groupBy("calendar_date")
        .agg(
            same_day_posts.alias("n_posts"),
            *(expr.alias(name) for name, expr in lag_features.items()),
        )
        .filter(F.isnotnull("n_posts"))
        .withColumns(month_features)
    )
    assembled_df = VectorAssembler(
        inputCols=[*lag_features, *month_features], outputCol="inputs"
    ).transform(features_df)
    return assembled_df.select("calendar_date", "n_posts", "inputs")


def forecast_posts(daily_df: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return ``predicted_posts`` for the last ``holdout_days`` days, training on the earlier dates.

    Uses ridge regression on log-transformed counts so that a single storm night cannot dominate the
    fit. Returns an empty DataFrame if the training period is shorter than the holdout period.
    """
    features_df = materialize(build_forecast_features(daily_df))
    n_days, max_date = features_df.agg(F.count("*"), F.max("calendar_date")).first()
    if n_days < 2 * holdout_days:
        return features_df.select(
            "calendar_date", "n_posts", F.lit(0.0).alias("predicted_posts")
        ).limit(0)

    is_holdout = F.col("calendar_date") > date_literal(
        max_date - timedelta(days=holdout_days)
    )
    regression = LinearRegression(
        featuresCol="inputs", regParam=L2_PENALTY, solver="normal"
    )
    model = regression.fit(
        features_df.filter(~is_holdout).withColumn("label", F.log1p("n_posts"))
    )
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_posts")
    return model.transform(features_df.filter(is_holdout)).select(
        "calendar_date", "n_posts", predicted
    )
