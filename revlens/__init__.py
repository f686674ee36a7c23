"""Review sentiment analytics on Spark: cleaning, scoring, deduplication, aggregates and streams."""
