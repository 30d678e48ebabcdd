"""DataFrame -> DataFrame building blocks: dedup, cleaning, rollup, upsert, checks."""
