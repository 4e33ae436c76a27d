"""Retail lakehouse on Spark.

Lands three JSON feeds (carts, users, products), flattens them into bronze
tables, cleans them into silver tables and recomputes three revenue tables
(gold) per customer, product and category. Every step is a plain
DataFrame -> DataFrame function built from Spark's own expressions, so the
same code runs in batch and in Structured Streaming.

Layout:
    functions/   column expressions (parsing, banding, title case, money)
    sources/     feed readers, payload landing, commit records
    operators/   bronze, silver, snapshot selection, gold and reports
    streaming/   incremental appends with checkpoints
    plans/       layer runs, the full refresh and the runnable jobs
"""

__version__ = "0.1.0"
