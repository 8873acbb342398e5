"""E-commerce analytics: items, baskets, transactions and the purchase funnel."""
