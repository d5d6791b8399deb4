"""Connected components against a plain union of sets."""

import random

from tradelens.llm.components import components


def expected(links):
    group = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        merged = group.get(a, {a}) | group.get(b, {b})
        for node in merged:
            group[node] = merged
    return {node: min(members) for node, members in group.items()}


def check(spark, links):
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == expected(links)


def test_components_of_random_links_chains_and_stars(spark):
    draw = random.Random(3)
    links = [(draw.randrange(-150, 150), draw.randrange(-150, 150)) for _ in range(130)]
    links += [(k, k + 1) for k in range(1000, 1020)] + [(2050, k) for k in range(2000, 2100)]
    check(spark, links + [(None, 1), (5, None), (7, 7), (1000, 1001)])


def test_no_links_give_no_components(spark):
    check(spark, [])
