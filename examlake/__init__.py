"""examlake: Spark jobs for exam microdata delivered as column fragments.

The package reads landing fragments that each carry some columns of the same
students, aligns them by position within course, writes a typed wide table and
derives summaries, reports, data-quality views and item statistics from it.
Every transform takes and returns DataFrames; only ``sources`` and ``plans``
see paths, and nothing creates a Spark session at import time.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
