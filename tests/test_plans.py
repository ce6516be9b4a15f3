"""Plan shape: no Python UDF, no nested-loop join on the fact path, pushed-down scans,
and keys that do not depend on partitioning."""

import contextlib
import io
import random

from playbill import Warehouse
from playbill.operators.graph import connected_components
from playbill.operators.keys import dense_keys


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_fact_plan(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.001")
    plan = _plan(w.fact)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    formatted = plan
    assert "EqualTo(authorised,1)" in formatted
    # Every scan of the shows reads only the columns its lookup needs, never the whole row.
    show_scans = [line for line in formatted.splitlines() if "ReadSchema: struct<id:bigint" in line]
    assert show_scans
    assert all(line.count(":") < 8 for line in show_scans), show_scans


def test_dense_keys_do_not_depend_on_partitioning(spark):
    words = [f"w{random.Random(i).randint(0, 10**6):07d}-{i}" for i in range(500)]
    expected = {w: i + 1 for i, w in enumerate(sorted(words))}
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(w,) for w in words], "w string").repartition(parts)
        got = {r.w: r.k for r in dense_keys(df, ["w"], "k").collect()}
        assert got == expected, parts


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(45)] + [(100, 100), (101, 102)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected
