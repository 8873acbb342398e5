"""Assign marketing channels using source categories and ordered, user-defined rules. The first match wins."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    translate,
    trim,
    when,
)

from clickweave.operators.lookups import null_safe_join
from clickweave.settings import DEFAULTS, ChannelRule, Settings, SettingsError
from clickweave.sources.inputs import read_input

UNASSIGNED = "Unassigned"
MAX_RULES = 5000
"""Rules are compiled into a single expression to avoid a shuffle. Larger rule tables are rejected."""

_CONDITION_COLUMNS = ("source", "medium", "source_category")


@dataclass(frozen=True)
class Channels:
    """A source category lookup and ordered (channel, condition) rules on source, medium and category."""

    categories: DataFrame
    rules: Sequence[tuple[str, Column]]
    ignores_case: bool = False
    """Whether source and medium are lowercased and trimmed before the rules are evaluated."""

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Channels:
        """Load the rules from the settings, falling back to the input directory if none are configured."""
        categories = read_input(spark, data_dir, "source_categories")
        if settings.channel_rules:
            return cls.from_patterns(categories, settings.channel_rules)
        return cls.from_table(categories, read_input(spark, data_dir, "channel_rules"))

    @classmethod
    def from_patterns(
        cls, categories: DataFrame, rules: Sequence[ChannelRule]
    ) -> Channels:
        """Build rules from Spark SQL predicates."""
        return cls(
            categories,
            [(rule.channel, expr(rule.when)) for rule in rules],
            ignores_case=True,
        )

    @classmethod
    def from_table(cls, categories: DataFrame, rules: DataFrame) -> Channels:
        """Build exact-match rules ordered by ``rule_order``, treating null as a wildcard."""
        rows = rules.head(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise SettingsError(
                f"channel_rules has over {MAX_RULES} rows; list sources in source_categories instead"
            )
        return cls(
            categories,
            [
                (row.channel, _rule_condition(row))
                for row in sorted(rows, key=lambda row: row.rule_order)
            ],
        )

    def assign(
        self,
        df: DataFrame,
        source_column: str = "session_source",
        medium_column: str = "session_medium",
    ) -> DataFrame:
        """Add ``source_category`` and ``channel`` based on each row's source and medium."""
        df = null_safe_join(
            df,
            category_per_source(self.categories).withColumnRenamed(
                "source", source_column
            ),
            [source_column],
        )
        to_column = _normalize_text if self.ignores_case else col
        rule_inputs = (
            to_column(source_column).alias("source"),
            to_column(medium_column).alias("medium"),
            "source_category",
        )
        channel = coalesce(
            *(when(condition, name) for name, condition in self.rules), lit(UNASSIGNED)
        )
        try:
            return df.select(struct("*").alias("_row"), *rule_inputs).select(
                "_row.*", channel.alias("channel")
            )
        except AnalysisException as error:
            raise SettingsError(
                f"a channel rule is no condition on {_CONDITION_COLUMNS}: {error.getMessage()}"
            ) from error


def category_per_source(categories: DataFrame) -> DataFrame:
    """Deduplicate the lookup to one row per source, keeping the lexicographically smallest category."""
    return categories.groupBy("source").agg(
        F.min("source_category").alias("source_category")
    )


def _rule_condition(rule: Row) -> Column:
    predicates = [
        col(column) == rule[column]
        for column in _CONDITION_COLUMNS
        if rule[column] is not None
    ]
    return (
        reduce(lambda left, right: left & right, predicates)
        if predicates
        else lit(True)
    )


def _normalize_text(column: str) -> Column:
    return translate(
        trim(coalesce(column, lit(""))), string.ascii_uppercase, string.ascii_lowercase
    )
