"""Query-log analytics and workload replay on Spark.

The package turns database server CSV logs into replay workloads, runs them
against a target database from Spark executors and reports on the outcomes.
Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function; the ``plans.jobs`` module wires them to tables stored as Parquet.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
