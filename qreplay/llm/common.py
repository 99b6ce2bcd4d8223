"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qreplay import tables


PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def find_package_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it.

    Enough in local mode and on a shared file system; other clusters install
    the package or ship it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    folders = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_FOLDER not in folders:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [PACKAGE_FOLDER, *folders]))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table from ``tables_dir``."""
    find_package_on_workers(spark)
    return tables.table(spark, tables_dir, name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then see fixed rows and partitions: a lost executor re-reads
    files instead of computing non-repeatable values (row ids) again.
    """
    spark = df.sparkSession
    tables.use_configured_checkpoint_dir(spark)
    path = tables.work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_hash_mod(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``; 0 where the id is null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0))


def fresh_name(taken: list[str], name: str) -> str:
    """``name``, or a variant with underscores that no column in ``taken`` has."""
    lowered = {c.lower() for c in taken}
    while name.lower() in lowered:
        name = f"_{name}"
    return name


def appended_schema(schema: T.StructType, added: list[tuple[str, str]]) -> T.StructType:
    """``schema`` plus the ``added`` (name, DDL type) fields."""
    extra = [T.StructField(n, T._parse_datatype_string(t)) for n, t in added]
    return T.StructType([*schema.fields, *extra])
