"""Card-decline monitoring on Spark.

Decodes JSON payment events delivered by a message broker, enriches them with
customer and decline-rule lookups, totals the amounts over sliding event-time
windows and routes every enriched row to the sink its rule names.  The same
DataFrame transforms serve bounded backfills and Structured Streaming jobs.
"""

__all__ = ["schemas", "session"]
