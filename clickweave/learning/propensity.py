"""Purchase propensity model based on features available at session start."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, lit, log2, when

from clickweave.events.staging import session_events
from clickweave.functions.columns import is_event
from clickweave.functions.urls import strip_query_and_fragment
from clickweave.keys import CLIENT_KEY, SESSION_KEY
from clickweave.learning import ConvergenceError
from clickweave.operators.lookups import null_safe_join
from clickweave.operators.summaries import min_value, summarize_by_grains
from clickweave.sessions import measures
from clickweave.sources.scratch import materialize

# Events whose earlier occurrence in a client's history is used as a feature.
_MILESTONE_EVENTS = ("purchase", "add_to_cart", "login")
_ATTRIBUTES = (
    "session_source",
    "session_medium",
    "session_campaign",
    "device_category",
    "geo_country",
)
_FEATURES = (
    *_ATTRIBUTES,
    "landing_page",
    "visits_so_far",
    *(f"had_{name}" for name in _MILESTONE_EVENTS),
)

_EXAMPLES_PER_TASK = 100_000


def build_train_and_scoring_sets(
    events: DataFrame, cutoff_date: Column
) -> tuple[DataFrame, DataFrame]:
    """Return training sessions as of the end of ``cutoff_date``, and scoring sessions that start after it.

    Both sets contain string features and the ``purchased`` label, and are built from a single scan of the events.
    """
    first_timestamps = [
        min_value(f"first_{name}", when(is_event(name), col("event_timestamp")))
        for name in _MILESTONE_EVENTS
    ]
    start_attributes = measures.opening(
        "landing_page", "device_category", "geo_country"
    )
    train_sessions, train_clients, sessions, clients = summarize_by_grains(
        session_events(events).withColumn("is_known", col("event_date") <= cutoff_date),
        [
            [*SESSION_KEY, "is_known"],
            [*CLIENT_KEY, "is_known"],
            SESSION_KEY,
            CLIENT_KEY,
        ],
        [
            *measures.start(),
            start_attributes,
            measures.traffic_source("campaign"),
            *first_timestamps,
        ],
    )
    train_set = _build_features(
        train_sessions.filter("is_known"), train_clients.filter("is_known")
    )
    return train_set, _build_features(
        sessions.filter(col("session_start_date") > cutoff_date), clients
    )


def train_propensity_model(
    sessions: DataFrame, prior_strength: float = 30.0, max_iterations: int = 1000
) -> PipelineModel:
    """Fit a logistic regression with feature hashing, which needs no vocabulary and handles unseen values.

    The total L2 penalty is independent of the session count, so rare values only gain weight with enough evidence.
    """
    label = col("purchased").cast("double").alias("label")
    examples = materialize(
        sessions.groupBy(*_FEATURES, label).agg(count("*").alias("weight")), "examples"
    )
    num_examples, total_weight = examples.agg(count("*"), F.sum("weight")).first()
    if not num_examples:
        # With no training data, add one negative example with null features so the model predicts no purchases.
        placeholder = examples.sparkSession.range(1).select(
            lit(0.0).alias("label"), lit(1).alias("weight")
        )
        examples = examples.unionByName(placeholder, allowMissingColumns=True)
        num_examples = 1
        total_weight = 1

    # Gradient sums are order-dependent, so partition and sort the examples deterministically.
    examples = examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_TASK), *_FEATURES
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    regression = LogisticRegression(
        family="binomial", weightCol="weight", standardization=False
    )
    regression.setRegParam(prior_strength / total_weight).setMaxIter(max_iterations)
    model = Pipeline(stages=[hasher, regression]).fit(
        examples.sortWithinPartitions(*_FEATURES, "label")
    )
    if model.stages[-1].summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"the propensity model has not converged in {max_iterations} iterations"
        )
    return model


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Predict each session's purchase probability from its features."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(sessions).select(
        *SESSION_KEY, "session_start_date", "purchased", probability.alias("score")
    )


def _build_features(sessions: DataFrame, clients: DataFrame) -> DataFrame:
    history = clients.select(
        *CLIENT_KEY,
        *(col(f"first_{name}").alias(f"since_{name}") for name in _MILESTONE_EVENTS),
    )

    def has_prior_event(name: str) -> Column:
        return (
            (col(f"since_{name}") < col("session_start_timestamp"))
            .eqNullSafe(True)
            .cast("string")
        )

    return null_safe_join(sessions, history, CLIENT_KEY).select(
        *SESSION_KEY,
        "session_start_date",
        isnotnull("first_purchase").alias("purchased"),
        *_ATTRIBUTES,
        strip_query_and_fragment(col("landing_page")).alias("landing_page"),
        ceil(log2("session_number")).cast("string").alias("visits_so_far"),
        *(has_prior_event(name).alias(f"had_{name}") for name in _MILESTONE_EVENTS),
    )
