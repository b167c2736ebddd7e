"""DataFrame operators: cleaning, dedup, measures, quality checks, change feed, comparisons, sketches."""
