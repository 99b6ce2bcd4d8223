"""The exclusion pattern list, loaded from a one-column headerless CSV file.

Each record is one pattern in double quotes (inner quotes doubled); a record
may span lines and its spaces and backslashes are significant, so nothing is
trimmed or unescaped except doubled quotes.  An empty record is a NULL
pattern and gives no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay.sources.spool import assemble_records, text_lines


def write_pattern_csv(patterns: DataFrame, path: str) -> None:
    """Write patterns one per record in pattern_no order: each in double
    quotes with inner quotes doubled, a NULL pattern as an empty line.  One
    file; the list is a small, fixed configuration table."""
    p = F.col("query_pattern")
    line = F.when(p.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(p, F.lit('"'), F.lit('""')), F.lit('"')))
    (
        patterns.orderBy("pattern_no")
        .select(line.alias("value"))
        .coalesce(1)
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def read_exclusion_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Read a pattern file: ``pattern_no`` is the record's 1-based position
    in the file; an empty record is a NULL pattern and gives no row.

    Spark's CSV reader skips empty lines, which would renumber every pattern
    after a NULL one, so records are rebuilt from numbered lines instead.
    """
    lines = text_lines(spark, path, file_col="_file")
    records = assemble_records(lines, "_file", keep_empty=True)
    raw = F.col("raw")
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    pattern = F.when(quoted, F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).when(
        raw != "", raw
    )
    return records.where(raw != "").select(
        F.col("record_no").cast("long").alias("pattern_no"), pattern.alias("query_pattern")
    )


def load_exclusion_patterns(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Replace the pattern table at ``table_path`` with the file's patterns
    (never appends, so loading twice gives the same rows) and return it."""
    read_exclusion_patterns(spark, path).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
