"""Summaries kept current while their input is still arriving.

Each job is a Structured Streaming aggregation over a folder that receives
new Parquet files (results as they are loaded, log files as they are
delivered).  Aggregation state lives in the checkpoint, so a stopped and
restarted job resumes where it left off and never counts a row twice.

The summary table is written in update mode: every micro-batch writes only
the keys it changed, into its own ``_batch=<id>`` partition (a replayed
batch overwrites its partition, so writes are idempotent), and
``read_summary`` keeps each key's row from the latest batch.  Writes are
proportional to the changes, not to the table.  Jobs run with
``availableNow`` by default: they take in everything present and stop,
which is also how a scheduled job catches up after a restart.

Every partition of the aggregation state writes files of its own in every
micro-batch, however few rows it holds.  The state is therefore dealt over one
partition for each core (but 12 at least) where the session has more shuffle
partitions than that.  ``state_partitions`` sets another number, for a very
large state.  A stream keeps the number that it was first started with.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qreplay.functions.sqltext import bind_list, error_signature
from qreplay.operators.exclusion import compile_patterns
from qreplay.operators.logfilters import noise_free
from qreplay.streaming.ingest import MAX_FILE_AGE

LEAST_STATE_PARTITIONS = 12  # few cores may be there when a cluster starts
_starting = threading.Lock()


def _write_changes(path: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        if batch_id == 0:
            # An empty partition keeps the columns known while nothing has matched.
            rows.limit(0).write.mode("overwrite").parquet(f"{path}/_batch=-1")
        (
            rows.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(path)
        )

    return write


@contextmanager
def _dealt_over(spark: SparkSession, state_partitions: int | None) -> Iterator[None]:
    """Set the number of state partitions of a stream started inside.  There is no
    option for it: a stream copies the session's settings as it starts."""
    name = "spark.sql.shuffle.partitions"
    with _starting:
        usual = spark.conf.get(name)
        enough = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
        spark.conf.set(name, state_partitions or min(int(usual), enough))
        try:
            yield
        finally:
            spark.conf.set(name, usual)


def _run(
    agg: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, finish=None,
    state_partitions: int | None = None,
):
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(table_path, finish))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _dealt_over(agg.sparkSession, state_partitions):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_summary(spark: SparkSession, table_path: str, key: Sequence[str]) -> DataFrame:
    """The current summary: for every key (NULL parts equal), its row from
    the latest micro-batch that changed it."""
    changes = spark.read.parquet(table_path)
    value_cols = [c for c in changes.columns if c not in key and c != "_batch"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*value_cols), "_batch").alias("_v"))
    return latest.select(*key, *[F.col("_v")[c].alias(c) for c in value_cols])


def _stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int) -> DataFrame:
    options = {"maxFilesPerTrigger": max_files, "maxFileAge": MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


def live_run_statistics(
    spark: SparkSession, source_dir: str, schema: T.StructType, table_path: str, checkpoint: str,
    max_files_per_batch: int = 16, available_now: bool = True, state_partitions: int | None = None,
):
    """Executed, succeeded and failed counts per run, kept current."""
    results = _stream(spark, source_dir, schema, max_files_per_batch)
    agg = results.groupBy("run_timestamp").agg(
        F.count(F.lit(1)).alias("executed"), F.count_if(F.col("success")).alias("succeeded")
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn("failed", F.col("executed") - F.col("succeeded"))

    return _run(agg, table_path, checkpoint, available_now, finish, state_partitions)


def live_error_summary(
    spark: SparkSession, source_dir: str, schema: T.StructType, table_path: str, checkpoint: str,
    max_files_per_batch: int = 16, available_now: bool = True, state_partitions: int | None = None,
):
    """Failures per run and error signature, kept current."""
    results = _stream(spark, source_dir, schema, max_files_per_batch)
    failed = results.where(F.col("success") == F.lit(False))
    agg = failed.groupBy("run_timestamp", error_signature("output").alias("signature")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _run(agg, table_path, checkpoint, available_now, state_partitions=state_partitions)


def streaming_distinct_statements(
    spark: SparkSession, source_dir: str, schema: T.StructType, patterns: DataFrame, database: str,
    table_path: str, checkpoint: str, max_files_per_batch: int = 16, available_now: bool = True,
    state_partitions: int | None = None,
):
    """One database's distinct statements (noise and exclusions removed),
    kept current as log files arrive.  The fixed pattern list is compiled
    into the streaming filter."""
    compiled = compile_patterns(patterns)
    log = _stream(spark, source_dir, schema, max_files_per_batch)
    kept = log.where(
        noise_free() & (F.col("database_name") == F.lit(database)) & ~compiled.match_any("debug_query_string")
    )
    agg = kept.groupBy("user_name", "database_name", "debug_query_string").agg(
        F.max(bind_list("event_detail")).alias("event_detail"), F.count(F.lit(1)).alias("records")
    )
    return _run(agg, table_path, checkpoint, available_now, state_partitions=state_partitions)
