"""Daily trip analytics on Spark.

Monthly trip files are fetched, rolled up to one row per pickup day
(passengers, total distance, longest trip), published, and loaded into a
warehouse table by replacement or keyed upsert; the table is served in
ordered, paged date ranges.  Every step is a DataFrame operator that runs on
Spark, so the same code serves a laptop and a large cluster.
"""
