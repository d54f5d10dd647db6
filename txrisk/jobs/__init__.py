"""Batch jobs. Each takes its inputs and an output folder, and writes its tables there."""
