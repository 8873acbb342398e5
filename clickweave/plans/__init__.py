"""Pipelines that keep stored tables up to date: loads, incremental refreshes and the full build."""
