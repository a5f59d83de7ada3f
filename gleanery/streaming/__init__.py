"""Streaming jobs that update results as files arrive, and restart without data loss or duplicates.

Each ``run_*`` job keeps its checkpoints and tables under one output path. By default it processes
all available files and returns the current result; see ``runner.Schedule``.
"""
