"""Paid media: ad name lookups, platform-reported conversions, and cost and performance reports."""
