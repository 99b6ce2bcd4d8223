"""CSV log and pattern-file round trips keep every record and character."""

import os
import tempfile

import pytest
from qreplay.sources import patterns as pattern_io


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)


def test_pattern_file_round_trip_and_replace(spark):
    # Made-up patterns: multi-line with a significant trailing space, doubled
    # quotes, backslashes, a leading blank, a repeat and a NULL in the middle.
    rows = [(1, "VACUUM%"), (2, "select a\n  from b \n where c = 'r' "), (3, "typname = ''%''"),
            (4, None), (5, r"SELECT \* FROM f\(%\)"), (6, "  SET x%"), (7, "VACUUM%"), (8, 'say "hi"')]
    table = spark.createDataFrame(rows, "pattern_no long, query_pattern string")
    base = tempfile.mkdtemp(prefix="patterns-")
    pattern_io.write_pattern_csv(table, f"{base}/p.csv")
    first = pattern_io.load_exclusion_patterns(spark, f"{base}/p.csv", f"{base}/table").collect()
    again = pattern_io.load_exclusion_patterns(spark, f"{base}/p.csv", f"{base}/table").collect()
    expected = sorted((no, p) for no, p in rows if p is not None)
    assert sorted((r.pattern_no, r.query_pattern) for r in first) == expected
    assert sorted((r.pattern_no, r.query_pattern) for r in again) == expected
