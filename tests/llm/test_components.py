"""Connected components against a plain walk through the graph."""

import random

from dealflow.llm import components as module
from dealflow.llm.components import components


def _walked(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_graphs(spark):
    pick = random.Random(5)
    sparse = [(1000 + pick.randrange(150), 1000 + pick.randrange(150)) for _ in range(90)]
    star = [(-5, k) for k in range(500, 540)] + [(540, -5), (540, -5)]
    links = sparse + star + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _walked(links)
    assert components(spark.createDataFrame([(7, 7)], "a long, b long")).count() == 0


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(module, "cut_lineage", lambda df, keep=module.cut_lineage: stored.append(1) or keep(df))
    found = components(spark.range(200).selectExpr("id as a", "id + 1 as b")).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}
    assert len(stored) < 60
