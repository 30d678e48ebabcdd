"""nightload: nightly star-schema loads as Spark DataFrame jobs.

The package ingests raw sales lines, recorded customer API pages and
source product/stock tables, cleans and deduplicates them, rolls stock up
per product, upserts the fact and dimension tables with audit times and
checks the warehouse's quality.  Every step is a lazy DataFrame
transformation so that Catalyst can prune, push down and pipeline it.

Layout:

* ``functions``  column expressions (null tokens, lenient numbers, dates, text)
* ``sources``    readers: table folders, CSV files, recorded and live API pages, JDBC
* ``operators``  DataFrame -> DataFrame building blocks (dedup, cleaning, rollup,
                 upsert, constraints, quality)
* ``plans``      the jobs and reports, each a function of (spark, base_dir)
* ``streaming``  incremental sales ingestion with Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
