"""barwise: daily price bars on Spark.

Landed vendor files become typed bars (``barwise.sources.landed``), pass a
quality gate (``barwise.operators.quality``), feed per-ticker indicators
computed with window functions (``barwise.operators.indicators``) and are
upserted into month-partitioned raw and metric tables
(``barwise.sources.warehouse``) by daily, backfill and replay jobs
(``barwise.plans.jobs``) or continuously (``barwise.streaming``).
"""
