"""Connected components against a plain search."""

import random

import pytest

from sparkclassify.llm.components import connected_components


def lowest_reachable(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def random_links(seed):
    rng = random.Random(seed)
    return [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]


@pytest.mark.parametrize("links", [
    [],
    [(1, 1), (None, 2), (3, None)],
    [(5, 1), (1, 5), (5, 1), (9, 1)],
    [(i, i + 1) for i in range(20)],
    [(7, 3), (7, 5), (9, 5), (9, 8)],
    random_links(1),
])
def test_components_equal_a_plain_search(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == lowest_reachable(links)
