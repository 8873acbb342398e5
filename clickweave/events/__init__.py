"""Event staging, flattened tables per event type, and data quality checks on the raw export."""
