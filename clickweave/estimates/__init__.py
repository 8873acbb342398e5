"""Approximate aggregations using fixed-size sketches that are merged before the shuffle."""
