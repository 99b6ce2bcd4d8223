"""Exact duplicates by a tree merge of sorted digest runs.

Every partition of the documents is one run: its distinct text digests, each
with the best row that has it.  Runs then merge ``fan_in`` at a time, round
after round, until one level covers the corpus.  The aggregates hold structs,
so Spark plans each round as a sort aggregate: tasks sort their digests, send
one row for each digest and run group, and the receiving side merges the
sorted runs.  However many copies a text has, a merge therefore sees at most
``fan_in`` rows for it and never a whole group of copies.

A 64-bit digest orders the runs; the SHA-256 beside it verifies each match, so
two texts whose short digests collide stay apart at every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.llm.common import fresh_name, read_table, stage


def merge_runs(runs: DataFrame, run_count: int, fan_in: int = 16) -> DataFrame:
    """Merge digest runs into one row for each text.

    ``runs`` has ``run`` (0 to ``run_count`` - 1), ``digest``, ``sha``, ``best``
    (a struct; the greatest wins) and ``copies``.
    """
    level = runs.groupBy("run", "digest", "sha").agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
    while run_count > 1:
        run_count = -(-run_count // fan_in)
        level = (
            level.withColumn("run", (F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest", "sha")
            .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
        )
    return level.drop("run")


def exact_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", fan_in: int = 16) -> DataFrame:
    """One row for each row of ``docs``: which of the equal texts stays.

    Returns ``row_id`` (position of the row in ``docs``), ``id``, ``keep_id``
    (id of the row that stays), ``group_size``, ``kept`` and ``sha`` (binary
    SHA-256 of the text).  The row with the greatest id stays.  A null text
    equals the empty one.  A null id loses to every other id; among rows that
    share text and id, the last one stays, so every group keeps exactly one
    row.  An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.spark_partition_id().alias("run"),
            F.col(id).alias("id"),
            F.xxhash64(body).alias("digest"),
            F.unhex(F.sha2(body.cast("binary"), 256)).alias("sha"),
        ),
        "digest-runs",
    )
    return choose_copies(rows, fan_in)


def choose_copies(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """Decide for staged digest rows (``row_id, run, id, digest, sha``)."""
    run_count = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = merge_runs(
        rows.select("run", "digest", "sha", F.struct("id", "row_id").alias("best"), F.lit(1).alias("copies")),
        run_count,
        fan_in,
    )
    # Most texts are unique; only the shared ones have to find their rows again.
    shared = merged.where("copies > 1").select("digest", "sha", "best", "copies")
    return rows.join(shared, ["digest", "sha"], "left").select(
        "row_id",
        "id",
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
        "sha",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` without the copies that :func:`exact_duplicates` rejects."""
    row, run, digest, sha = (fresh_name(docs.columns, c) for c in ("row_id", "run", "digest", "sha"))
    body = F.coalesce(F.col(text), F.lit(""))
    staged = stage(
        docs.withColumns(
            {
                row: F.monotonically_increasing_id(),
                run: F.spark_partition_id(),
                digest: F.xxhash64(body),
                sha: F.unhex(F.sha2(body.cast("binary"), 256)),
            }
        ),
        "documents-with-digests",
    )
    rows = staged.select(
        F.col(row).alias("row_id"), F.col(run).alias("run"), F.col(id).alias("id"),
        F.col(digest).alias("digest"), F.col(sha).alias("sha"),
    )
    dropped = choose_copies(rows).where("not kept").select(F.col("row_id").alias(row))
    return staged.join(dropped, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in ``documents``: for each row the id that stays, the
    number of copies and the text's SHA-256."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256")
    )
