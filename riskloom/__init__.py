"""Loan default risk on Spark: features, datasets, boosted trees, scoring and monitoring."""

__version__ = "0.1.0"
