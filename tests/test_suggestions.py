"""Suggested names against comparing every pair."""

import random
import re
from collections import Counter

import pytest

from conftest import tables_dir
from qreplay.operators import suggestions
from qreplay.operators.followup import missing_objects


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(missing, texts):
    objects = set()
    for kind, name in missing:
        quoted = re.search('"([^"]*)"', name)
        objects.add((kind, (quoted[1] if quoted else name.split("(")[0]).lower()))
    names = Counter()
    for text in set(texts) - {None}:
        code = re.sub(r"(')[^']*'?|/\*.*?\*/|--[^\n]*", lambda m: (m[1] or "") + " ", text, flags=re.S)
        found = {run.lower() for run in re.findall(r"[\w.]+", code) if run[0] == "_" or run[0].isalpha()}
        names.update((found | {name.rsplit(".", 1)[-1] for name in found}) - {""})
    for _, name in objects:
        names.pop(name, None)
    result = []
    for kind, name in objects:
        near = [(d, -n, other) for other, n in names.items() if abs(len(other) - len(name)) < 3 and (d := distance(name, other)) < 3]
        best = min(near, default=(None, None, None))
        result.append((kind, name, best[2], best[0]))
    return sorted(result)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_for_recorded_runs(spark, scale):
    log, results = (spark.read.parquet(f"{tables_dir(scale)}/{name}.parquet") for name in ("query_log", "replay_results"))
    missing = missing_objects(results).select("kind", "name")
    expected = plain(map(tuple, missing.collect()), [r[0] for r in log.select("debug_query_string").collect()])
    assert expected and sorted(map(tuple, suggestions.object_suggestions(missing, log).collect())) == expected


def test_suggestions_for_made_up_names(spark):
    pick = random.Random(9)
    name = lambda: "".join(pick.choices("abé_", k=pick.randrange(1, 8)))
    texts = [f"SELECT {name()}, '{name()}' FROM s.{name()} -- {name()}" for _ in range(120)] + [None, "", "t. .u 1x"]
    missing = [("relation", f'"{name()}" of "{name()}"') for _ in range(40)] + [("function", f"{name()}(int)") for _ in range(20)] + [("column", "T")]
    found = suggestions.object_suggestions(
        spark.createDataFrame(missing, "kind string, name string"), spark.createDataFrame([(t,) for t in texts], "debug_query_string string")
    )
    assert sorted(map(tuple, found.collect())) == plain(missing, texts)
