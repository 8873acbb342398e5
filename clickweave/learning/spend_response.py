"""Per-campaign response curves of clicks to spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    isnotnull,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from clickweave.functions.measures import HALF_CENT


def fit_spend_response(cost: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit ``clicks = clicks_at_one_dollar * spend ** elasticity`` for every campaign whose spend varies.

    An elasticity below 1 means diminishing returns. All campaigns are fitted in a single aggregation.
    """
    campaign_key = ("platform", "campaign_id")
    daily_totals = (
        cost.filter(isnotnull("campaign_id"))
        .groupBy(*campaign_key, "date_day")
        .agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))
        .filter((col("clicks") > 0) & (col("spend") > HALF_CENT))
    )
    log_columns = ln("clicks"), ln("spend")
    clicks_vary = F.min("clicks") < F.max("clicks")
    fits = daily_totals.groupBy(*campaign_key).agg(
        count("*").alias("days"),
        when(clicks_vary, regr_slope(*log_columns)).otherwise(0.0).alias("elasticity"),
        exp(regr_intercept(*log_columns)).alias("clicks_at_one_dollar"),
        when(clicks_vary, regr_r2(*log_columns)).alias("r_squared"),
        (F.max("spend") - F.min("spend") > HALF_CENT).alias("spend_varies"),
    )
    return fits.filter((col("days") >= min_days) & col("spend_varies")).drop(
        "spend_varies"
    )
