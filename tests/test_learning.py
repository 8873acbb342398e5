"""Tests for fitted models on held-out data and on synthetic data with known ground truth."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import date_sub, lit

from clickweave import Settings
from clickweave.definitions import prepend_sql_definitions
from clickweave.events.staging import read_events
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.learning import (
    ConvergenceError,
    forecast,
    jobs,
    media_mix,
    propensity,
    segments,
)
from clickweave.sessions.channels import Channels
from clickweave.sources.tables import small_table
from tests.building import cost_row, day, event, flat, make_input_df, write_inputs
from tests.comparing import assert_matches_sql, assert_rows_equal, to_sorted_rows


def test_propensity_meets_holdout_auc_and_is_reproducible_after_reload_or_retraining(
    spark, large_dir, tmp_path
):
    scored_df = jobs.purchase_propensity(spark, large_dir, output_dir=str(tmp_path))
    sessions_pdf = scored_df.toPandas()
    positives = sessions_pdf.purchased.sum()
    negatives = (~sessions_pdf.purchased).sum()
    auc = (
        sessions_pdf.score.rank()[sessions_pdf.purchased].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.6
    assert sessions_pdf.score.mean() == pytest.approx(
        sessions_pdf.purchased.mean(), rel=0.2
    )

    model = PipelineModel.load(f"{tmp_path}/purchase_propensity_model")
    train_end_date = date_sub(lit(sessions_pdf.session_start_date.min()), 1)
    train_df, scoring_df = propensity.build_train_and_scoring_sets(
        read_events(spark, large_dir), train_end_date
    )
    assert to_sorted_rows(propensity.score(model, scoring_df)) == to_sorted_rows(
        scored_df
    )
    assert to_sorted_rows(
        propensity.score(
            propensity.train_propensity_model(train_df.repartition(3)), scoring_df
        )
    ) == to_sorted_rows(scored_df)


def test_propensity_has_no_label_leakage_from_scored_sessions(spark, tmp_path):
    train_events = [
        event("purchase" if n % 3 else "scroll", client=f"c{n}", source=str(n % 2))
        for n in range(30)
    ]
    scores = []
    for name in ("purchase", "scroll"):
        scoring_events = [
            event(at=20 * MICROS_PER_DAY, session=2, source="unseen"),
            event(name, at=20 * MICROS_PER_DAY + 1, session=2),
        ]
        post_cutoff_event = event(name, at=20 * MICROS_PER_DAY, client="c0")
        data_dir = write_inputs(
            tmp_path / name,
            web_events=[*train_events, *scoring_events, post_cutoff_event],
        )
        scores.append(
            jobs.purchase_propensity(spark, data_dir).select("score").collect()
        )
    assert scores[0] == scores[1] and len(scores[0]) == 1


@pytest.mark.parametrize(
    "past, expected", [([], 0.0), (["scroll"], 0.0), (["purchase"], 1.0)]
)
def test_propensity_falls_back_to_purchase_rate_without_both_classes(
    spark, tmp_path, past, expected
):
    data_dir = write_inputs(
        tmp_path,
        web_events=[*map(event, past), event(at=14 * MICROS_PER_DAY, session=2)],
    )
    assert_rows_equal(
        jobs.purchase_propensity(spark, data_dir).select("session_id", "score"),
        [(2, expected)],
    )


def test_propensity_training_raises_when_not_converged(spark, small_dir):
    train_df, _ = propensity.build_train_and_scoring_sets(
        read_events(spark, small_dir), lit(day(999))
    )
    with pytest.raises(ConvergenceError):
        propensity.train_propensity_model(train_df, max_iterations=2)


def test_segments_are_compact_and_independent_of_row_order(spark, large_dir):
    measures_df = segments.compute_client_measures(read_events(spark, large_dir))
    segmented_df = segments.with_segments(measures_df)
    assert_rows_equal(
        segments.with_segments(measures_df.repartition(3)), to_sorted_rows(segmented_df)
    )

    clients_pdf = segmented_df.toPandas()
    features = np.log1p(clients_pdf[list(segments.MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(clients_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clients_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[clients_pdf.index, clients_pdf.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_client_measures_match_sql(spark, messy_dir):
    query = """
        SELECT stream_id, user_pseudo_id, count(*) AS sessions, sum(count_pageviews)::BIGINT AS page_views,
            sum(purchase_count)::BIGINT AS purchases, coalesce(sum(sum_event_value_in_usd), 0) AS revenue,
            max(max(session_start_date)) OVER () - max(session_start_date) AS recency_days
        FROM session_facts GROUP BY stream_id, user_pseudo_id
    """
    clients_df = jobs.client_segments(spark, messy_dir).drop("segment")
    assert_matches_sql(
        clients_df, prepend_sql_definitions(query, "session_facts"), messy_dir
    )


@pytest.mark.parametrize(
    "names, expected",
    [(["scroll"] * 3, [0, 0, 0]), (["scroll", "scroll", "purchase"], [0, 0, 1])],
)
def test_segment_count_does_not_exceed_distinct_feature_vectors(
    spark, tmp_path, names, expected
):
    events = [
        event(name, client=str(i), event_value_in_usd=float(len(name)))
        for i, name in enumerate(names)
    ]
    clients_df = jobs.client_segments(
        spark, write_inputs(tmp_path, web_events=events)
    ).orderBy("user_pseudo_id")
    assert [client.segment for client in clients_df.collect()] == expected


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    daily_df = forecast.daily_sessions(
        read_events(spark, large_dir), Channels.read(spark, large_dir)
    )
    counts = {
        (stream, channel, date.toordinal()): sessions
        for stream, channel, date, sessions in daily_df.collect()
    }
    origin = max(ordinal for _, _, ordinal in counts) - 14

    squared_error = naive_squared_error = 0
    for stream, channel, date, actual, predicted in forecast.backtest(
        daily_df
    ).collect():
        assert actual == counts.get((stream, channel, date.toordinal()), 0)
        same_weekday = origin - (origin - date.toordinal()) % 7
        squared_error += (actual - predicted) ** 2
        naive_squared_error += (
            actual - counts.get((stream, channel, same_weekday), 0)
        ) ** 2
    assert squared_error < 0.8 * naive_squared_error


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    history = [
        ("s", "a", day(offset), 7000 if offset % 7 == 5 else 1400)
        for offset in range(56)
    ]
    holdout = [("s", "a", day(69), 1), ("s", "new", day(60), 10**6)]
    daily_df = small_table(
        spark,
        history + holdout,
        "stream_id string, channel string, day date, sessions bigint",
    )
    expected = {
        ("a", day(offset)): 7000 if offset % 7 == 5 else 1400
        for offset in range(56, 70)
    }
    predictions = {
        (row.channel, row.forecast_date): row.forecast_sessions
        for row in forecast.backtest(daily_df).collect()
    }
    assert predictions == pytest.approx(expected, rel=0.05)


def test_spend_response_recovers_square_root_curve(spark, tmp_path):
    costs = [
        cost_row(offset, campaign_id="root", spend=float(offset**2), clicks=3 * offset)
        for offset in range(8)
    ]
    costs += [
        cost_row(offset, campaign_id="flat", spend=1.0 + offset, clicks=5)
        for offset in range(7)
    ]
    fits_df = jobs.campaign_spend_response(
        spark, write_inputs(tmp_path, campaign_report=costs)
    )
    assert_rows_equal(
        fits_df.drop("platform"),
        [("root", 7, 0.5, 3.0, 1.0), ("flat", 7, 0.0, 5.0, None)],
    )


def test_media_mix_recovers_simulated_effect(spark, tmp_path):
    rng = np.random.default_rng(8)
    days = np.arange(200)
    spend = {
        platform: rng.exponential(100, len(days))
        for platform in ("Facebook_Ads", "useless_ads")
    }
    adstock = np.convolve(spend["Facebook_Ads"], 0.4 * 0.6**days)[: len(days)]
    true_effect = 900 * adstock / (adstock + spend["Facebook_Ads"].mean())
    revenue = (
        2000
        + 3 * days
        + 400 * (days % 7 == 6)
        + true_effect
        + rng.normal(0, 10, len(days))
    )

    purchases = [
        event("purchase", offset * MICROS_PER_DAY, event_value_in_usd=value)
        for offset, value in enumerate(revenue)
    ]
    costs = [
        cost_row(offset, platform, spend=value)
        for platform in spend
        for offset, value in enumerate(spend[platform])
    ]
    data_dir = write_inputs(tmp_path, web_events=purchases * 2, campaign_report=costs)
    meta_fit, no_effect_fit = sorted(jobs.media_mix_model(spark, data_dir).collect())

    assert (meta_fit.platform, meta_fit.carry_over) == ("meta_ads", 0.6)
    assert meta_fit.extra_revenue == pytest.approx(true_effect.sum(), rel=0.1)
    assert (
        meta_fit.extra_revenue_low < true_effect.sum() < meta_fit.extra_revenue_high
        and meta_fit.uncertainty_left < 0.1
    )
    assert 0 < meta_fit.marginal_return < meta_fit.return_on_spend
    assert 0 <= no_effect_fit.extra_revenue < 0.1 * true_effect.sum()
    assert meta_fit.holdout_error < meta_fit.baseline_holdout_error / 3


def test_media_mix_incremental_revenue_does_not_exceed_total_revenue(spark, tmp_path):
    spend = 100 + np.random.default_rng(9).random(60)
    purchases = [
        event("purchase", offset * MICROS_PER_DAY, event_value_in_usd=value - 100)
        for offset, value in enumerate(spend)
    ]
    costs = [cost_row(offset, spend=value) for offset, value in enumerate(spend)]
    (fit,) = jobs.media_mix_model(
        spark, write_inputs(tmp_path, web_events=purchases, campaign_report=costs)
    ).collect()
    assert 0 < fit.extra_revenue <= (spend - 100).sum()


def test_media_mix_output_is_finite_and_non_negative_on_messy_data(spark, messy_dir):
    fits_pdf = jobs.media_mix_model(spark, messy_dir).drop("platform").toPandas()
    assert (
        len(fits_pdf) == 3
        and np.isfinite(fits_pdf).all(axis=None)
        and (fits_pdf >= 0).all(axis=None)
    )


def test_constant_spend_yields_wide_interval_dominated_by_prior(spark, tmp_path):
    revenue = np.random.default_rng(10).normal(1000, 20, 60)
    purchases = [
        event("purchase", offset * MICROS_PER_DAY, event_value_in_usd=value)
        for offset, value in enumerate(revenue)
    ]
    costs = [cost_row(offset, spend=100.0) for offset in range(60)]
    data_dir = write_inputs(tmp_path, web_events=purchases, campaign_report=costs)
    priors = Settings(media_prior_share=0.1), Settings(media_prior_share=0.3)
    low_prior_fit, high_prior_fit = (
        jobs.media_mix_model(spark, data_dir, prior).first() for prior in priors
    )
    assert min(low_prior_fit.uncertainty_left, high_prior_fit.uncertainty_left) > 0.9
    assert high_prior_fit.extra_revenue_high > 10 * high_prior_fit.extra_revenue_low
    assert high_prior_fit.extra_revenue == pytest.approx(
        3 * low_prior_fit.extra_revenue, rel=0.1
    )


def test_media_mix_includes_all_spend_and_deduplicates_transactions(spark):
    duplicate_purchases = [
        event("purchase", offset_micros, event_value_in_usd=10.0, transaction_id="t")
        for offset_micros in (0, MICROS_PER_DAY)
    ]
    purchases_without_id = [
        event(
            "purchase",
            MICROS_PER_DAY,
            event_value_in_usd=1.0,
            transaction_id=transaction_id,
        )
        for transaction_id in ("", "", None)
    ]
    costs_df = make_input_df(
        spark,
        "campaign_report",
        [cost_row(0, spend=8.0), cost_row(1, spend=-3.0), cost_row(5, spend=20.0)],
    )
    daily_df = media_mix.aggregate_daily_spend_and_revenue(
        flat(spark, (duplicate_purchases + purchases_without_id) * 2), costs_df
    )
    assert_rows_equal(
        daily_df.select("day", "revenue"),
        [(day(0), 10.0), (day(1), 3.0), (day(5), None)],
    )
    assert media_mix.fit_media_mix(daily_df, prior_share=0.5).first().spend == 25.0


def test_spend_pause_lift_is_measured_against_control_markets(spark, tmp_path):
    def make_market_rows(column, amounts_by_market, **extra_fields):
        return [
            {
                "market_id": market,
                "date_day": day(offset),
                column: amount,
                **extra_fields,
            }
            for market, amounts_by_day in amounts_by_market.items()
            for offset, amount in amounts_by_day.items()
        ]

    # Market 1 is paused from day 20, market 2's pause is too short, market 3 is the control and market 4 has no sales.
    treatment_revenue = {5: 999.0, 6: 60.0, 19: 40.0, 26: 999.0, 27: 150.0, 28: 999.0}
    spend = {
        1: {19: 10.0},
        2: {19: 999.0},
        3: {19: 5.0, 27: 10.0, 18: None},
        4: {19: 999.0},
    }
    data_dir = write_inputs(
        tmp_path,
        spend_pauses=[
            {
                "market_id": market,
                "platform": "a",
                "first_day": day(20),
                "last_day": day(end_offset),
            }
            for market, end_offset in ((1, 27), (2, 26))
        ],
        market_sales=make_market_rows(
            "revenue", {1: treatment_revenue, 2: {19: 999.0}, 3: {10: 7.0, 27: 14.0}}
        ),
        market_spend=make_market_rows("spend", spend, platform="a")
        + make_market_rows("spend", spend, platform="A"),
    )
    assert_rows_equal(
        jobs.spend_pause_lift(spark, data_dir), [("a", 1, 50.0, 20.0, 2.5)]
    )
