"""Every query with reference SQL returns exactly the SQL's rows (DuckDB over
the same Parquet tables), on the smallest scale and on the odd tables with
NULLs, repeated rows and repeated keys."""

import glob
import os

import pytest

from compare import compare
from conftest import tables_dir
from qreplay.plans import jobs

SQL_FILES = sorted(glob.glob(os.path.join(os.path.dirname(__file__), "..", "qreplay", "*", "sql", "*.sql")))
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
def test_matches_reference_sql(spark, sql_file, scale):
    d = tables_dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    name = os.path.basename(sql_file)[:-4]
    with open(sql_file, encoding="utf-8") as f:
        sql = f.read()
    ok, msg = compare(getattr(jobs, name)(spark, d), sql, d)
    assert ok, msg
