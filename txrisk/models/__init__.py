"""Fraud model training, scoring and analysis."""
