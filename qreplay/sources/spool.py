"""Quote-aware record assembly, and the ``~``-separated outcome spool.

A spooled outcome file holds records of nine ``~``-separated fields: the run
stamp ``yyyyMMdd  HH:mm:ss`` (two spaces), quoted user, database and
statement, the length, quoted ``True``/``False``, quoted output, and start
and end stamps ``yyyyMMdd HH:mm:ss``.  Quotes inside quoted fields are
doubled and a quoted field may span lines.

Records are rebuilt from physical lines without reading a file in one task:
the quote parity before each line is a running total of quote counts per file
and a line outside quotes starts a record; both that parity and the record
numbers come from one pass over fixed blocks of lines.  Only the lines of one
record are ever gathered together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qreplay.functions.sqltext import format_run_time
from qreplay.operators.ordinal import asc, rank_within
from qreplay.operators.results import error_summary, run_statistics
from qreplay.schemas import RESULT_COLUMNS, RUN_STAMP_FORMAT, STATEMENT_TIME_FORMAT
from qreplay.sources.logcsv import relative_path


def text_lines(spark: SparkSession, path: str, file_col: str = "file", root: str | None = None) -> DataFrame:
    """Physical lines of text files with their 1-based line numbers.

    Lines split at ``\\n`` only.  Each file split is read in order by one
    task, so a line's number is the number of lines in the file's earlier
    splits plus its place in its own split.  Only a small table with one row
    per split is aggregated and scanned in order; the lines themselves are
    neither sorted nor shuffled.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        relative_path(F.col("_metadata.file_path"), root).alias(file_col),
        F.col("_metadata.file_block_start").alias("_start"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_in"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy(file_col, "_start", "_pid").agg(
        F.min("_in").alias("_base"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(file_col).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        F.col(file_col).alias("_s_file"), F.col("_start").alias("_s_start"), F.col("_pid").alias("_s_pid"),
        "_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    joined = raw.join(
        offsets,
        (F.col(file_col) == F.col("_s_file")) & (F.col("_start") == F.col("_s_start")) & (F.col("_pid") == F.col("_s_pid")),
        "inner",
    )
    return joined.select(file_col, (F.col("_off") + F.col("_in") - F.col("_base") + 1).alias("line_no"), "line")


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def assemble_records(
    lines: DataFrame, file_col: str, keep_empty: bool = False, block: int = 65536
) -> DataFrame:
    """Join physical lines into records that end at a newline outside quotes.

    Input columns: ``file_col``, ``line_no`` (1-based, per file), ``line``.
    Output: ``file_col``, ``record_no`` (from 1), ``raw`` (the record's lines
    joined by newlines), ``open_quote`` (a quote left open to the end of the
    file).  With ``keep_empty=False`` empty records are skipped and not
    numbered; otherwise they are records with an empty ``raw``.

    One pass over fixed blocks of lines computes, for both possible quote
    parities entering the block, which lines start records and how many
    records precede each line; a small per-block table then fixes each
    block's real parity and record offset.  A file of any size is spread over
    many blocks, and the lines are read once for the windows and once for
    the block totals.
    """
    blk = F.floor((F.col("line_no") - 1) / F.lit(block)).cast("long")
    t = lines.withColumn("_blk", blk).withColumn("_q", _quotes(F.col("line")))
    w = Window.partitionBy(file_col, "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_cq", F.sum("_q").over(w))
    before = F.col("_cq") - F.col("_q")
    for p in (0, 1):
        start = F.pmod(before + F.lit(p), F.lit(2)) == 0
        numbered = start if keep_empty else start & (F.col("line") != "")
        t = t.withColumn(f"_s{p}", start)
        t = t.withColumn(f"_k{p}", numbered.cast("long"))
        t = t.withColumn(f"_r{p}", F.sum(f"_k{p}").over(w))

    totals = t.groupBy(file_col, "_blk").agg(
        F.sum("_q").alias("_tq"), F.sum("_k0").alias("_tk0"), F.sum("_k1").alias("_tk1")
    )
    prior = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_qoff", F.coalesce(F.sum("_tq").over(prior), F.lit(0)))
    totals = totals.withColumn("_pin", F.pmod(F.col("_qoff"), F.lit(2)))
    totals = totals.withColumn("_tk", F.when(F.col("_pin") == 0, F.col("_tk0")).otherwise(F.col("_tk1")))
    offsets = totals.select(
        F.col(file_col).alias("_off_file"),
        F.col("_blk").alias("_off_blk"),
        "_qoff",
        "_pin",
        F.coalesce(F.sum("_tk").over(prior), F.lit(0)).alias("_roff"),
    )
    joined = t.join(
        offsets, F.col(file_col).eqNullSafe(F.col("_off_file")) & (F.col("_blk") == F.col("_off_blk")), "inner"
    )
    even = F.col("_pin") == 0
    starts = F.when(even, F.col("_s0")).otherwise(F.col("_s1"))
    located = joined.select(
        file_col,
        "line_no",
        "line",
        starts.alias("_starts"),
        (F.col("_roff") + F.when(even, F.col("_r0")).otherwise(F.col("_r1"))).alias("record_no"),
        (F.col("_qoff") + F.col("_cq")).alias("_cum_q"),
    )
    if not keep_empty:
        # An empty line outside quotes is a whole (empty) record: skip it.
        located = located.where(~(F.col("_starts") & (F.col("line") == "")))
    return located.groupBy(file_col, "record_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("raw"),
        (F.pmod(F.max("_cum_q"), F.lit(2)) == 1).alias("open_quote"),
    )


# A field: runs of characters other than ~ and ", or quoted segments.
_FIELDS = r'~((?:[^~"]++|"[^"]*+")*+)'


def split_fields(raw: Column) -> Column:
    """Fields of a record split at ``~`` outside quotes, with surrounding quotes
    removed and doubled quotes undone."""
    parts = F.regexp_extract_all(F.concat(F.lit("~"), raw), F.lit(_FIELDS), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        return F.when(quoted, F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(parts, unquote)


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _stamp_ok(f: Column, fmt: str, shape: str) -> Column:
    return f.rlike(shape) & F.try_to_timestamp(f, F.lit(fmt)).isNotNull()


_RUN_SHAPE = r"^[0-9]{8}  [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TIME_SHAPE = r"^[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_spool(records: DataFrame, file_col: str = "spool_file") -> DataFrame:
    """Classify assembled spool records.

    Adds ``fields`` (the split fields) and ``reason``: NULL for a good record,
    else 'fields' (not exactly 9 fields, or an open quote), 'length' (field 5
    is not an integer), 'success' (field 6 is neither True nor False) or
    'time' (a stamp does not parse).
    """
    f = split_fields(F.col("raw"))
    df = records.withColumn("fields", f)
    g = _field
    reason = (
        F.when(F.col("open_quote") | (F.size("fields") != 9), "fields")
        .when(g(4).try_cast("int").isNull(), "length")
        .when(~g(5).isin("True", "False"), "success")
        .when(
            ~(
                _stamp_ok(g(0), RUN_STAMP_FORMAT, _RUN_SHAPE)
                & _stamp_ok(g(7), STATEMENT_TIME_FORMAT, _TIME_SHAPE)
                & _stamp_ok(g(8), STATEMENT_TIME_FORMAT, _TIME_SHAPE)
            ),
            "time",
        )
    )
    return df.withColumn("reason", reason)


def good_records(parsed: DataFrame, file_col: str = "spool_file", first_sequence: int = 1) -> DataFrame:
    """Result rows of the good records, with fresh sequence numbers that
    increase with (file, record_no), starting at ``first_sequence``."""
    good = parsed.where(F.col("reason").isNull())
    g = _field
    rows = good.select(
        F.to_timestamp_ntz(g(0), F.lit(RUN_STAMP_FORMAT)).alias("run_timestamp"),
        g(1).alias("userquery"),
        g(2).alias("database"),
        g(3).alias("statement"),
        g(4).try_cast("int").alias("query_length"),
        (g(5) == "True").alias("success"),
        g(6).alias("output"),
        F.to_timestamp_ntz(g(7), F.lit(STATEMENT_TIME_FORMAT)).alias("timestamp_start"),
        F.to_timestamp_ntz(g(8), F.lit(STATEMENT_TIME_FORMAT)).alias("timestamp_end"),
        F.col(file_col).alias("spool_file"),
        "record_no",
    )
    numbered = rank_within(rows, by=[], order=[asc("spool_file"), asc("record_no")], out="_n", method="row_number")
    return numbered.select(
        (F.col("_n") + F.lit(first_sequence - 1)).cast("long").alias("sequence"),
        *RESULT_COLUMNS[1:], "spool_file", "record_no",
    )


def rejected_records(parsed: DataFrame, file_col: str = "spool_file") -> DataFrame:
    """Records the load rejects, with file, position, raw text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.col(file_col).alias("spool_file"), "record_no", "raw", "reason"
    )


def spool_records(spool_lines: DataFrame) -> DataFrame:
    """Assembled and classified records of a table of spool lines
    (``spool_file``, ``line_no``, ``line``)."""
    records = assemble_records(spool_lines.select("spool_file", "line_no", "line"), "spool_file")
    return parse_spool(records)


def load_results(parsed: DataFrame, results_path: str, rejects_path: str | None = None) -> DataFrame:
    """Append good records to the results table at ``results_path``, numbering
    them after the table's current greatest sequence, and keep rejects at
    ``rejects_path``.  A bad record never aborts the load."""
    spark = parsed.sparkSession
    start = 1
    try:
        existing = spark.read.parquet(results_path)
        top = existing.agg(F.max("sequence")).first()[0]
        start = (top or 0) + 1
    except Exception as exc:  # a first load finds no table
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    good = good_records(parsed, first_sequence=start)
    good.write.mode("append").parquet(results_path)
    if rejects_path:
        rejected_records(parsed).write.mode("append").parquet(rejects_path)
    return good


def _read_if_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or none of the rows of ``like`` before its first load."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(like.schema).parquet(path) if there else like.limit(0)


def finish_replay(parsed: DataFrame, results: DataFrame, path: str) -> DataFrame:
    """Close out runs: load spooled outcomes and report every run's totals.

    Good records are added to ``path``/results, numbered after ``results``, and
    bad ones to ``path``/rejects.  Each of the two skips spool files that it
    already has, so a rerun loads nothing twice.  Error summaries go to a new
    folder below ``path``/errors, one headerless CSV folder for each run."""
    spark = parsed.sparkSession

    def append(rows_of, folder: str) -> DataFrame:
        known = _read_if_written(spark, folder, rows_of(parsed)).select("spool_file").distinct()
        rows_of(parsed.join(known, "spool_file", "left_anti")).write.mode("append").parquet(folder)
        return spark.read.parquet(folder)

    earlier = _read_if_written(spark, f"{path}/results", good_records(parsed.limit(0)))
    top = results.select("sequence").unionByName(earlier.select("sequence")).agg(F.max("sequence")).first()[0] or 0
    append(rejected_records, f"{path}/rejects")
    loaded = append(lambda rows: good_records(rows, first_sequence=top + 1), f"{path}/results")
    everything = results.select(*RESULT_COLUMNS, F.lit(0).alias("_new")).unionByName(
        loaded.select(*RESULT_COLUMNS, F.lit(1).alias("_new"))
    )

    errors = error_summary(everything)
    order = [F.col("run"), F.col("n").desc(), F.col("signature").asc_nulls_last()]
    (
        errors.withColumnRenamed("run_timestamp", "run")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.partitionBy("run")
        .options(header="false", quote='"', escape='"', nullValue="", emptyValue='""')
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(f"{path}/errors/{uuid.uuid4().hex}")
    )
    first = F.min(F.struct(-F.col("n"), F.col("signature").isNull(), "signature"))
    top_errors = errors.groupBy(F.col("run_timestamp").alias("run")).agg(F.count(F.lit(1)).alias("signatures"), first.alias("top"))
    added = everything.groupBy(F.col("run_timestamp").alias("added_run")).agg(F.sum("_new").alias("loaded"))
    run = F.col("run_timestamp")
    return (
        run_statistics(everything)
        .join(added, run.eqNullSafe(F.col("added_run")))
        .join(top_errors, run.eqNullSafe(F.col("run")), "left")
        .select(
            "run_timestamp", "loaded", "executed", "succeeded", "failed",
            F.coalesce("signatures", F.lit(0)).cast("long").alias("signatures"), F.col("top.signature").alias("top_signature"),
        )
    )


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.coalesce(F.replace(c, F.lit('"'), F.lit('""')), F.lit("")), F.lit('"'))


def spool_line(results: DataFrame) -> Column:
    """One outcome in the spool format."""
    success = F.when(F.col("success"), F.lit('"True"')).when(~F.col("success"), F.lit('"False"')).otherwise(F.lit('""'))
    return F.concat_ws(
        "~",
        F.coalesce(format_run_time("run_timestamp", run_stamp=True), F.lit("")),
        _quoted(F.col("userquery")),
        _quoted(F.col("database")),
        _quoted(F.col("statement")),
        F.coalesce(F.col("query_length").cast("string"), F.lit("")),
        success,
        _quoted(F.col("output")),
        F.coalesce(format_run_time("timestamp_start"), F.lit("")),
        F.coalesce(format_run_time("timestamp_end"), F.lit("")),
    )


def write_results_spool(results: DataFrame, path: str) -> DataFrame:
    """Write outcomes as ``~``-separated spool text files (one per task, in
    sequence order) and return (sequence, line)."""
    lines = results.select("sequence", spool_line(results).alias("line"))
    (
        lines.sortWithinPartitions("sequence")
        .select("line")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )
    return lines
