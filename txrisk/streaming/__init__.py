"""Structured Streaming jobs.

Each builder takes streaming DataFrames and an output directory and returns a ``Stream``,
which can process the available input once or run continuously. All jobs can be safely stopped and
restarted at any point.
"""
