"""Structured Streaming versions of the landing jobs.

Each stream keeps its progress in a checkpoint folder and writes its sinks so
that a replayed micro-batch overwrites exactly what it wrote before: stopping
and restarting from the checkpoint loses and duplicates nothing.
"""
