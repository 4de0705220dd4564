"""Histogram-based gradient-boosted trees on Spark: parameters, binning, tree growth, scoring and cross-validation."""
