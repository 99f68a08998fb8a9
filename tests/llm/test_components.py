"""Connected components against a search in plain Python."""

import random

import pytest

from ledgerloom.llm.components import component_roots


def _roots(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        if start not in found:
            waiting = [start]
            while waiting:
                node = waiting.pop()
                if node not in found:
                    found[node] = start
                    waiting.extend(near[node])
    return {(node, root) for node, root in found.items() if node != root}


_RANDOM = random.Random(3)
GRAPHS = {
    "none": [],
    "loops only": [(4, 4), (-2, -2)],
    "chain in mixed order": _RANDOM.sample([(i, i + 1) if i % 3 else (i + 1, i) for i in range(150)], 150),
    "hub that is not the least": [(50, i) for i in range(100)] * 2,
    "two roots for one node": [(9, 1), (9, 2), (8, 2), (8, 3)],
    "random": [(_RANDOM.randrange(-200, 200), _RANDOM.randrange(-200, 200)) for _ in range(220)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_every_node_gets_the_least_of_its_component(spark, name):
    found = component_roots(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == _roots(GRAPHS[name])
