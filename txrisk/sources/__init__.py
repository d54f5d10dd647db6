"""Readers and writers for tables, CSV exports and stored models."""
