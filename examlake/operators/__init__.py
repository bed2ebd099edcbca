"""DataFrame-to-DataFrame operators: positions and zips, relational steps,
aggregates, data-quality views, item analysis and models."""
