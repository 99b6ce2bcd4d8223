"""Files keep every character and time, and streams every late file."""

import datetime
import os
import time

from pyspark.sql import functions as F

from qreplay.functions.sqltext import format_run_time
from qreplay.operators import results
from qreplay.plans import jobs
from qreplay.schemas import LOG_COLUMNS
from qreplay.streaming.live import live_error_summary, read_summary

DAY = 86_400


def write_log(path, message, age_days=0):
    cells = ['"%s"' % message.replace('"', '""') if c == "event_message" else "" for c in LOG_COLUMNS]
    path.write_bytes((",".join(cells) + "\n").encode())
    stamp = time.time() - age_days * DAY
    os.utime(path, (stamp, stamp))


def test_error_summary_without_failures_is_empty(spark, tmp_path):
    schema = "run_timestamp timestamp_ntz, success boolean, output string"
    source, table = str(tmp_path / "results"), str(tmp_path / "summary")
    rows = [(datetime.datetime(2026, 3, 17), True, "No error")]
    spark.createDataFrame(rows, schema).write.parquet(source)
    live_error_summary(spark, source, spark.read.parquet(source).schema, table, str(tmp_path / "checkpoint"))
    summary = read_summary(spark, table, ["run_timestamp", "signature"])
    assert summary.columns == ["run_timestamp", "signature", "n"]
    assert summary.collect() == []


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamp = F.lit("2026-03-08 02:30:00").cast("timestamp_ntz")  # an hour that New York skipped
        row = spark.range(1).select(format_run_time(stamp), format_run_time(stamp, run_stamp=True)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("20260308 02:30:00", "20260308  02:30:00")


def test_exported_signatures_keep_their_blanks(spark, tmp_path):
    tables = tmp_path / "tables"
    run = datetime.datetime(2026, 3, 17)
    rows = [(1, run, False, "ERROR:  column  of relation "), (2, run, False, "ERROR:  column  of relation ")]
    schema = "sequence long, run_timestamp timestamp_ntz, success boolean, output string"
    spark.createDataFrame(rows, schema).write.parquet(str(tables / "replay_results.parquet"))
    expected = jobs.export_error_summary(spark, str(tables), path=str(tmp_path / "out")).first()["signature"]
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert expected in text


def test_many_signatures_are_ranked_by_several_tasks(spark):
    run = datetime.datetime(2026, 3, 17)
    rows = [(run, False, f"ERROR:  no table t{i % 400:03}") for i in range(600)]
    failed = spark.createDataFrame(rows, "run_timestamp timestamp_ntz, success boolean, output string")
    ranked = results.ranked_error_summary(failed, results.busiest_runs(failed))
    found = ranked.withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in found}) > 1
    expected = sorted(((r["n"], r["signature"]) for r in found), key=lambda r: (-r[0], r[1]))
    assert [(r["n"], r["signature"]) for r in sorted(found, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in found) == list(range(1, 401))
