"""spendlens: expense-ledger auditing on Spark.

Loads a published expense ledger idempotently, models it as a star schema with
point-in-time (SCD type 2) member attribution, ranks members and parties by
robust deviation from their regional peers, measures category and supplier
concentration, resolves suppliers to their ultimate owners, applies a change
feed with Structured Streaming, masks personal identifiers, gates publication
on data-quality checks and feeds an append-only audit queue.

Every transform is a function from DataFrames to a DataFrame; the ``plans``
package wires them into jobs that read a folder of Parquet tables.
"""

__all__ = ["config", "session"]
