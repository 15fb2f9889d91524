"""playstar: a Spark-native star-schema ETL for music streaming activity.

It turns raw JSON activity logs and song catalogue records into a star schema:
staging tables, a ``songplays`` fact kept by keyed upsert, four dimensions
(``users``, ``songs``, ``artists``, ``time``), quality checks, and batch,
backfill and streaming refresh jobs.  Everything is expressed with DataFrames,
Spark SQL and Structured Streaming so Catalyst plans the work.
"""

__version__ = "0.1.0"
