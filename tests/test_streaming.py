"""Streaming and incremental jobs survive restarts and equal their batch
counterparts; redeliveries and reruns add nothing."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import normalise
from conftest import tables_dir
from qreplay.operators import results as R
from qreplay.operators.workload import distinct_statements
from qreplay.schemas import LOG_TABLE_COLUMNS
from qreplay.streaming import  live


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_live_run_statistics_equals_batch_across_restarts(spark):
    d = tables_dir("sf0.001")
    res = spark.read.parquet(f"{d}/replay_results.parquet")
    base = tempfile.mkdtemp(prefix="live-")
    seqs = sorted(r.sequence for r in res.select("sequence").collect())
    cuts = [seqs[0], seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3], seqs[-1] + 1]
    for lo, hi in zip(cuts, cuts[1:]):
        res.where((F.col("sequence") >= lo) & (F.col("sequence") < hi)).write.mode("append").parquet(f"{base}/src")
        live.live_run_statistics(spark, f"{base}/src", res.schema, f"{base}/stats", f"{base}/ck1")
        live.live_error_summary(spark, f"{base}/src", res.schema, f"{base}/errors", f"{base}/ck2")
    live.live_run_statistics(spark, f"{base}/src", res.schema, f"{base}/stats", f"{base}/ck1")
    stats = live.read_summary(spark, f"{base}/stats", ["run_timestamp"])
    assert _rows(stats.select("run_timestamp", "executed", "succeeded", "failed")) == _rows(R.run_statistics(res))
    errors = live.read_summary(spark, f"{base}/errors", ["run_timestamp", "signature"])
    assert _rows(errors.select("run_timestamp", "signature", "n")) == _rows(R.error_summary(res))
    # Later batches rewrite only the keys they changed.
    assert spark.read.parquet(f"{base}/stats").count() >= stats.count()


def test_streaming_distinct_statements_equals_batch(spark):
    d = tables_dir("odd")
    log = spark.read.parquet(f"{d}/query_log.parquet").select(*LOG_TABLE_COLUMNS)
    pats = spark.read.parquet(f"{d}/exclusion_patterns.parquet")
    base = tempfile.mkdtemp(prefix="sds-")
    for half in (0, 1):
        log.where(F.pmod(F.hash("event_time", "event_message"), F.lit(2)) == half).write.mode("append").parquet(f"{base}/src")
        live.streaming_distinct_statements(spark, f"{base}/src", log.schema, pats, "retail_dw", f"{base}/t", f"{base}/ck")
    key = ["user_name", "database_name", "debug_query_string"]
    got = live.read_summary(spark, f"{base}/t", key).select(*key, "event_detail", "records")
    assert _rows(got) == _rows(distinct_statements(log, pats, "retail_dw"))


def test_replayed_micro_batch_overwrites_its_changes(spark):
    base = tempfile.mkdtemp(prefix="changes-")
    write = live._write_changes(f"{base}/t")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    write(first, 0)
    later = spark.createDataFrame([("a", 5)], "k string, n long")
    write(later, 1)
    write(later, 1)  # the same batch again, as after a crash before its commit
    got = sorted(tuple(r) for r in live.read_summary(spark, f"{base}/t", ["k"]).collect())
    assert got == [("a", 5), ("b", 2)]
    assert spark.read.parquet(f"{base}/t").count() == 3


def test_state_is_not_dealt_over_all_shuffle_partitions(spark):
    base = tempfile.mkdtemp(prefix="state-")
    results = spark.range(300).select((F.col("id") % 100).cast("string").alias("run_timestamp"), (F.col("id") % 3 == 0).alias("success"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for name, asked, expected in (("usual", None, max(12, spark.sparkContext.defaultParallelism)), ("asked", 15, 15)):
            for _ in range(2):
                results.write.mode("append").parquet(f"{base}/{name}/src")
                live.live_run_statistics(
                    spark, f"{base}/{name}/src", results.schema, f"{base}/{name}/t", f"{base}/{name}/ck", state_partitions=asked
                )
            assert len(glob.glob(f"{base}/{name}/ck/state/0/[0-9]*")) == expected
            assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
            stats = live.read_summary(spark, f"{base}/{name}/t", ["run_timestamp"])
            assert {r.executed for r in stats.collect()} == {6} and stats.count() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
