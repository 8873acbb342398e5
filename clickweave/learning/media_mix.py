"""Bayesian media mix model that estimates incremental revenue per platform, with carry-over and saturation.

Daily revenue is modelled as a trend and day-of-week baseline plus a non-negative multiple of each platform's saturated
adstock (Jin et al., "Bayesian Methods for Media Mix Modeling with Carryover and Shape Effects", 2017). Spend rarely
drops to zero, so revenue at zero spend may be weakly identified. Each estimate therefore includes a credible interval
and the fraction of prior uncertainty that remains. The estimates are time-series associations and are causal only if
spend was not set in response to demand. Use ``estimate_pause_lift`` for a causal estimate.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    map_from_entries,
    nullif,
    struct,
    when,
)

from clickweave.functions.columns import is_event
from clickweave.functions.measures import HALF_CENT, total
from clickweave.functions.parameters import parameter
from clickweave.functions.traffic import report_platform
from clickweave.learning import ConvergenceError
from clickweave.operators.summaries import first_event, first_non_null, summarize
from clickweave.sources.tables import small_table

_SCHEMA = """
    platform string, spend double, carry_over double, half_saturation double, extra_revenue double,
    extra_revenue_low double, extra_revenue_high double, uncertainty_left double, return_on_spend double,
    marginal_return double, holdout_error double, baseline_holdout_error double
"""

# Candidate (decay, half-saturation) pairs. Decay is the fraction of adstock carried over to the next day.
# Half-saturation is the adstock at half the maximum effect, as a multiple of the platform's mean daily spend.
_RESPONSE_SHAPES = tuple(
    itertools.product((0.0, 0.2, 0.4, 0.6, 0.8), (0.5, 1.0, 2.0, 4.0))
)

_MARGINAL_SPEND_STEP = 0.01
_GRID = (np.arange(32) + 0.5) / 32
_CHAINS = 3
_FIRST_DRAWS = 400
_MOST_DRAWS = 100_000


def aggregate_daily_spend_and_revenue(events: DataFrame, cost: DataFrame) -> DataFrame:
    """Return purchase ``revenue`` and a map of ``spend`` by platform for each ``day`` in either table.

    Resent transactions are deduplicated. Revenue is null on days with no events, since it is unknown.
    """
    transaction_id = nullif(parameter("transaction_id"), lit(""))
    dedup_keys = {
        "transaction_id": transaction_id,
        "lone_event": when(transaction_id.isNull(), col("event_id")),
    }
    sale_aggs = [
        first_event({"day": "event_date"}),
        first_non_null("value", "event_value_in_usd"),
    ]
    sales = summarize(
        events.filter(is_event("purchase")).withColumns(dedup_keys),
        ["stream_id", *dedup_keys],
        sale_aggs,
    )
    tracked = sales.unionByName(
        events.select(col("event_date").alias("day")), allowMissingColumns=True
    )

    platform = lower(report_platform(col("platform"))).alias("platform")
    spend = cost.groupBy(col("date_day").alias("day"), platform).agg(
        total("spend").alias("spend")
    )
    spend = spend.groupBy("day").agg(
        map_from_entries(collect_list(struct("platform", "spend"))).alias("spend")
    )
    return (
        tracked.groupBy("day")
        .agg(total("value").alias("revenue"))
        .join(spend, "day", "full")
    )


def fit_media_mix(
    daily: DataFrame, prior_share: float, holdout_days: int = 14
) -> DataFrame:
    """Estimate each platform's response shape, incremental revenue with a 90% credible interval, and marginal return.

    The prior attributes up to about ``prior_share`` of revenue to all media combined. An ``uncertainty_left`` near 1
    means the estimate mostly reflects the prior. The two holdout errors are the RMSE of daily revenue over the last
    ``holdout_days``, for models trained on the earlier days with and without media terms. The fit runs on the driver,
    using events and cost that Spark has already aggregated to one row per calendar day.
    """
    rows = sorted(daily.collect(), key=lambda row: row.day)
    platforms = sorted({platform for row in rows for platform in row.spend or ()})
    if not platforms:
        return small_table(daily.sparkSession, [], _SCHEMA)
    days = np.array([row.day.toordinal() for row in rows])
    observed = np.array([row.revenue is not None for row in rows])
    spend = np.array(
        [
            [(row.spend or {}).get(platform, 0.0) for row in rows]
            for platform in platforms
        ]
    )
    mean_spend = np.maximum(spend.clip(min=0).mean(axis=1), HALF_CENT)
    responses, perturbed = (
        _compute_saturated_adstock(days, spend / mean_spend[:, None] * scale)
        for scale in (1, 1 + _MARGINAL_SPEND_STEP)
    )
    regression = _BayesianRegression(
        revenue=np.array([row.revenue for row in rows if row.revenue is not None]),
        baseline=np.column_stack([np.eye(7)[days % 7], days - days[0]])[observed],
        responses=responses[..., observed],
        prior_shares=prior_share * mean_spend / mean_spend.sum(),
    )

    errors = regression.holdout_errors(observed.sum() - holdout_days)
    results = []
    for index, (shapes, weights) in enumerate(zip(*regression.draws(observed.sum()))):
        lift, perturbed_lift = (
            weights * curves[index].sum(axis=1)[shapes]
            for curves in (responses, perturbed)
        )
        decay, half_saturation = _RESPONSE_SHAPES[np.bincount(shapes).argmax()]
        prior_std = (
            regression.prior_shares[index]
            * regression.revenue.sum()
            * np.sqrt(1 - 2 / np.pi)
        )
        uncertainty_ratio = min(lift.std() / prior_std, 1.0) if prior_std > 0 else 1.0
        total_spend = spend[index].sum()
        returns = (
            (
                lift.mean() / total_spend,
                (perturbed_lift - lift).mean() / (_MARGINAL_SPEND_STEP * total_spend),
            )
            if total_spend >= HALF_CENT
            else (None, None)
        )
        estimate = lift.mean(), *np.quantile(lift, [0.05, 0.95]), uncertainty_ratio
        results.append(
            (
                platforms[index],
                total_spend,
                decay,
                half_saturation * mean_spend[index],
                *estimate,
                *returns,
                *errors,
            )
        )
    return small_table(daily.sparkSession, results, _SCHEMA)


def _compute_saturated_adstock(days: np.ndarray, spend: np.ndarray) -> np.ndarray:
    """Return saturated adstock by platform, candidate shape and day. Negative spend reduces adstock, floored at 0."""

    def compute_response(decay: float, half_saturation: float) -> np.ndarray:
        weights = np.triu(decay ** np.abs(days[:, None] - days))
        adstock = (spend @ weights / weights.sum(axis=0)).clip(min=0)
        return adstock / (adstock + half_saturation)

    return np.stack([compute_response(*shape) for shape in _RESPONSE_SHAPES], axis=1)


@dataclass(frozen=True)
class _BayesianRegression:
    revenue: np.ndarray
    """Observed revenue, indexed by day."""
    baseline: np.ndarray
    """Baseline design matrix, indexed by day and term."""
    responses: np.ndarray
    """Saturated adstock, indexed by platform, candidate shape and day."""
    prior_shares: np.ndarray
    """Scale of the half-normal prior on each platform's revenue share."""

    def draws(self, train_days: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample on the first ``train_days`` until convergence. Return shapes and weights by platform and draw."""
        if self.revenue[:train_days].sum() <= 0:
            return np.zeros((len(self.responses), 1), int), np.zeros(
                (len(self.responses), 1)
            )
        chains, num_draws = [
            self._chain(train_days, seed) for seed in range(_CHAINS)
        ], _FIRST_DRAWS
        while num_draws <= _MOST_DRAWS:
            samples = np.array(
                [
                    list(itertools.islice(chain, num_draws // 4, num_draws))
                    for chain in chains
                ]
            )
            shapes, weights = samples.transpose(2, 3, 0, 1)
            if (
                weights.mean(axis=2).var(axis=1)
                <= 0.05 * weights.var(axis=2).mean(axis=1)
            ).all():
                return shapes.reshape(len(shapes), -1).astype(int), weights.reshape(
                    len(weights), -1
                )
            num_draws *= 2
        raise ConvergenceError("the chains of the media mix model do not agree")

    def holdout_errors(self, train_days: int) -> tuple[float | None, float | None]:
        """Return the holdout RMSE with and without media terms, or None for both if ``train_days`` is too small."""
        if train_days <= self.baseline.shape[1]:
            return None, None

        def compute_rmse(target: np.ndarray) -> float:
            predicted = (
                self.baseline[train_days:]
                @ np.linalg.pinv(self.baseline[:train_days])
                @ target[:train_days]
            )
            return np.sqrt(np.mean((target[train_days:] - predicted) ** 2))

        fits = zip(self.responses, *self.draws(train_days))
        media_revenue = sum(
            weights @ candidates[shapes] / len(weights)
            for candidates, shapes, weights in fits
        )
        return compute_rmse(self.revenue - media_revenue), compute_rmse(self.revenue)

    def _chain(
        self, train_days: int, seed: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a Gibbs sampler: draw the noise variance, then each platform's shape and contribution given the others.

        A contribution is a platform's incremental revenue over the training days. Their sum is capped at total revenue.
        """
        rng = np.random.default_rng(seed)
        total_revenue = self.revenue[:train_days].sum()
        baseline = self.baseline[:train_days]
        response_sums = self.responses[..., :train_days].sum(axis=2)
        inverse_sums = np.divide(
            1,
            response_sums,
            out=np.zeros_like(response_sums),
            where=response_sums > 1e-3,
        )
        residual_projection = np.eye(train_days) - baseline @ np.linalg.pinv(baseline)
        unit_responses = (
            self.responses[..., :train_days]
            @ residual_projection
            * inverse_sums[..., None]
        )
        residuals = self.revenue[:train_days] @ residual_projection
        dof = max(round(residual_projection.trace()), 1)
        shapes = np.zeros(len(unit_responses), int)
        contributions = np.zeros(len(unit_responses))

        while True:
            noise_variance = (
                residuals @ residuals + (1e-4 * total_revenue) ** 2 / train_days
            ) / rng.chisquare(dof)
            for platform, candidates in enumerate(unit_responses):
                residuals += contributions[platform] * candidates[shapes[platform]]
                precision = (candidates**2).sum(axis=1) / noise_variance + (
                    self.prior_shares[platform] * total_revenue
                ) ** -2
                upper_bound = max(
                    total_revenue - contributions.sum() + contributions[platform],
                    1e-9 * total_revenue,
                )
                shapes[platform], contributions[platform] = (
                    _sample_shape_and_contribution(
                        candidates @ residuals / noise_variance,
                        precision,
                        upper_bound,
                        rng,
                    )
                )
                residuals -= contributions[platform] * candidates[shapes[platform]]
            yield shapes.copy(), contributions * inverse_sums[
                np.arange(len(shapes)), shapes
            ]


def _sample_shape_and_contribution(
    linear_coef: np.ndarray,
    precision: np.ndarray,
    upper_bound: float,
    rng: np.random.Generator,
) -> tuple[int, float]:
    """Sample a shape and a contribution x in [0, upper_bound], weighted by exp(linear_coef * x - precision * x^2 / 2)."""
    mode = (linear_coef / precision).clip(0, upper_bound)
    half_width = 5 / (np.sqrt(precision) + np.abs(linear_coef - precision * mode) / 2)
    low = (mode - half_width).clip(min=0)
    high = (mode + half_width).clip(max=upper_bound)
    grid = low[:, None] + (high - low)[:, None] * _GRID
    log_weights = (
        grid * (linear_coef[:, None] - precision[:, None] * grid / 2)
        + np.log(high - low)[:, None]
    )
    shape, grid_index = np.unravel_index(
        (log_weights + rng.gumbel(size=grid.shape)).argmax(), grid.shape
    )
    return shape, grid[shape, grid_index]
