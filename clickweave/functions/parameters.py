"""Extract typed values from an event's key-value arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, least

from clickweave.settings import Amount, Parameter


def parameter(
    key: str, value_type: str = "string_value", source_column: str = "event_params"
) -> Column:
    """Return the ``value_type`` field of the first entry with ``key``, or null if the array, entry or field is missing.

    Looking up the entry by position, rather than with a higher-order function, keeps the expression eligible for
    codegen and lets the Parquet scan prune unused nested fields.
    """
    position = array_position(f"{source_column}.key", key).cast("int")
    # Repeat the expression so that Spark's subexpression elimination moves it into its own method. Inlined, each
    # lookup adds a loop to the scan's main method, which the JVM then takes seconds to compile.
    return get(f"{source_column}.value.{value_type}", least(position, position) - 1)


def amount(key: str) -> Column:
    """Return an event parameter's first non-null numeric field as a double. String values are never parsed."""
    numeric_fields = ("double_value", "float_value", "int_value")
    return coalesce(*(parameter(key, field).cast("double") for field in numeric_fields))


def extract_parameter_value(spec: Parameter | Amount) -> Column:
    """Extract the value of a configured parameter."""
    if isinstance(spec, Amount):
        return amount(spec.key)
    return parameter(spec.key, spec.value_type, spec.origin)
