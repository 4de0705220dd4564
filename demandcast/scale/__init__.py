"""Scalability and data skew utilities: salted joins, exact quantiles, running totals and scratch tables."""
