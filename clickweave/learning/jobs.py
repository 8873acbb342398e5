"""Model-fitting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub, lit

from clickweave.events.staging import get_latest_export_date, read_events
from clickweave.learning import forecast, media_mix, propensity, segments
from clickweave.learning.pause_lift import estimate_pause_lift
from clickweave.learning.spend_response import fit_spend_response
from clickweave.sessions.channels import Channels
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.inputs import read_input
from clickweave.sources.scratch import output_path
from clickweave.sources.tables import write_table

_SCORED_DAYS = 14


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the last two weeks of sessions by purchase probability, using a model trained on earlier events.

    Writes the scores and saves the model as ``purchase_propensity_model``, loadable with ``PipelineModel.load``.
    """
    events = read_events(spark, data_dir, settings)
    training_set, scoring_set = propensity.build_train_and_scoring_sets(
        events, date_sub(lit(get_latest_export_date(events)), _SCORED_DAYS)
    )
    model = propensity.train_propensity_model(training_set)
    model.write().overwrite().save(
        output_path(spark, output_dir, "purchase_propensity_model")
    )
    return write_table(
        propensity.score(model, scoring_set),
        output_path(spark, output_dir, "purchase_propensity"),
    )


def client_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment clients into five audiences by recency, activity and revenue."""
    return segments.with_segments(
        segments.compute_client_measures(read_events(spark, data_dir, settings))
    )


def campaign_spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's response curve of clicks against daily spend, to show diminishing returns."""
    return fit_spend_response(read_input(spark, data_dir, "campaign_report"))


def channel_sessions_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest daily session forecasts per site and channel against the last two weeks of actuals."""
    events = read_events(spark, data_dir, settings)
    channels = Channels.read(spark, data_dir, settings)
    return forecast.backtest(forecast.daily_sessions(events, channels))


def media_mix_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate incremental revenue from each platform's spend, with an uncertainty interval, adstock and saturation."""
    events = read_events(spark, data_dir, settings)
    campaign_report = read_input(spark, data_dir, "campaign_report")
    return media_mix.fit_media_mix(
        media_mix.aggregate_daily_spend_and_revenue(events, campaign_report),
        settings.media_prior_share,
    )


def spend_pause_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's return on ad spend by comparing paused markets with control markets that had no pause."""
    return estimate_pause_lift(
        *(
            read_input(spark, data_dir, name)
            for name in ("spend_pauses", "market_sales", "market_spend")
        )
    )
