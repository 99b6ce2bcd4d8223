"""Spool writing and loading: a lossless round trip, and record assembly,
field splitting and rejection reasons against a plain-Python parser."""

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from conftest import tables_dir
from qreplay.schemas import RESULT_SCHEMA
from qreplay.sources import spool


def python_records(text: str):
    records, cur, open_q = [], None, False
    for line in text.split("\n"):
        cur = [line] if not open_q else cur + [line]
        if line.count('"') % 2:
            open_q = not open_q
        if not open_q:
            records.append(("\n".join(cur), False))
    if open_q:
        records.append(("\n".join(cur), True))
    return [r for r in records if r[0] != ""]


def python_fields(raw: str):
    fields, cur, q = [], [], False
    for ch in raw:
        if ch == '"':
            q = not q
        if ch == "~" and not q:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _stamp(s, fmt, shape):
    if not re.fullmatch(shape, s):
        return False
    try:
        dt.datetime.strptime(s, fmt)
        return True
    except ValueError:
        return False


def python_reason(raw, open_q):
    f = python_fields(raw)
    if open_q or len(f) != 9:
        return "fields"
    if not re.fullmatch(r"\s*[+-]?[0-9]{1,9}\s*", f[4]):
        return "length"
    if f[5] not in ("True", "False"):
        return "success"
    if not (_stamp(f[0], "%Y%m%d  %H:%M:%S", r"[0-9]{8}  [0-9]{2}:[0-9]{2}:[0-9]{2}")
            and _stamp(f[7], "%Y%m%d %H:%M:%S", r"[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}")
            and _stamp(f[8], "%Y%m%d %H:%M:%S", r"[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}")):
        return "time"
    return None


def test_parse_matches_python_over_spool_table(spark):
    d = tables_dir("odd")
    lines = spark.read.parquet(f"{d}/result_spool.parquet")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.spool_file, []).append((r.line_no, r.line))
    expected_rejects, expected_good = {}, {}
    for f, ls in by_file.items():
        text = "\n".join(line for _, line in sorted(ls))
        for i, (raw, open_q) in enumerate(python_records(text), start=1):
            reason = python_reason(raw, open_q)
            if reason:
                expected_rejects[(f, i)] = (raw, reason)
            else:
                expected_good[(f, i)] = python_fields(raw)
    parsed = spool.spool_records(lines).checkpoint()
    rejects = {(r.spool_file, r.record_no): (r.raw, r.reason) for r in spool.rejected_records(parsed).collect()}
    assert rejects == expected_rejects
    good = spool.good_records(parsed).collect()
    assert {(r.spool_file, r.record_no) for r in good} == set(expected_good)
    for r in good:
        f = expected_good[(r.spool_file, r.record_no)]
        assert (r.userquery, r.database, r.statement, r.output) == (f[1], f[2], f[3], f[6])
        assert r.success == (f[5] == "True")
    seqs = [r.sequence for r in sorted(good, key=lambda r: (r.spool_file, r.record_no))]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)


def test_write_then_load_round_trip(spark):
    ts = dt.datetime(2026, 3, 17, 19, 0, 1)
    # Made-up outcomes with quotes, tildes, newlines and blanks in the text.
    rows = [
        (1, ts, "ana", "retail_dw", 'SELECT "x" FROM t WHERE a = \'~\'', 30, True, "1\n2\n3", ts, ts),
        (2, ts, "bob", "retail_dw", "  spaced  ", 10, False, 'ERROR:  relation "t" does not exist\nLINE 1: x', ts, ts),
        (3, ts, "", "retail_dw", "", 0, True, "", ts, ts),
        (4, ts, "eve", "retail_dw", 'a ""quoted"" ~ text\n', 7, False, "~~", ts, ts),
    ]
    df = spark.createDataFrame(rows, RESULT_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="spool-"), "spool")
    spool.write_results_spool(df, out)
    lines = spool.text_lines(spark, out, file_col="spool_file")
    parsed = spool.parse_spool(spool.assemble_records(lines, "spool_file"))
    assert parsed.where(F.col("reason").isNotNull()).count() == 0
    back = sorted((r.userquery, r.statement, r.query_length, r.success, r.output, r.run_timestamp)
                  for r in spool.good_records(parsed).collect())
    assert back == sorted((r[2], r[4], r[5], r[6], r[7], r[1]) for r in rows)


def test_load_appends_after_existing_sequences(spark):
    d = tables_dir("sf0.001")
    parsed = spool.spool_records(spark.read.parquet(f"{d}/result_spool.parquet")).checkpoint()
    base = tempfile.mkdtemp(prefix="results-")
    first = spool.load_results(parsed, f"{base}/results", f"{base}/rejects").count()
    spool.load_results(parsed, f"{base}/results", f"{base}/rejects")
    table = spark.read.parquet(f"{base}/results")
    assert table.count() == 2 * first
    assert table.select("sequence").distinct().count() == 2 * first


def test_block_boundaries_do_not_change_records(spark):
    lines = spark.read.parquet(f"{tables_dir('odd')}/result_spool.parquet").select("spool_file", "line_no", "line")
    big = spool.assemble_records(lines, "spool_file")
    tiny = spool.assemble_records(lines, "spool_file", block=3)
    assert big.exceptAll(tiny).count() == 0 and tiny.exceptAll(big).count() == 0
    kept = spool.assemble_records(lines, "spool_file", keep_empty=True, block=2)
    assert kept.count() >= big.count()


def test_text_lines_numbers_lines_across_splits(spark):
    d = tempfile.mkdtemp(prefix="lines-")
    expected = {}
    for fi in range(3):
        # Made-up text lines, some empty or quoted, in files cut into many splits.
        lines = [f"file{fi} line {i} " + "x" * (i % 7) for i in range(1, 60 + fi * 13)]
        lines.insert(5, "")
        lines.insert(9, '"quoted ~ stuff"')
        with open(f"{d}/f{fi}.txt", "w") as f:
            f.write("\n".join(lines) + "\n")
        expected.update({(f"f{fi}.txt", i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        got = {(os.path.basename(r.file), r.line_no): r.line for r in spool.text_lines(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
