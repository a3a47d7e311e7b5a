"""ordertrail: order reporting on Spark.

Loads and validates order records, order lines and sellers, keeps the best
record per business key within a trailing date window, joins them into a
line-level export with margins, and builds sales summaries, a status
funnel and data-quality checks from it, in batch or as streams.
"""
