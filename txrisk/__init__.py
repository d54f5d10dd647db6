"""Transaction risk scoring on Spark: account features, tree models, scoring and monitoring."""

__version__ = "0.1.0"
