"""Connected components against union-find."""

import random

from cartwheel.operators.components import components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def found(spark, links, kind="long"):
    df = spark.createDataFrame(links, f"a {kind}, b {kind}")
    return {row.id: row.label for row in components(df).collect()}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    links += links[:20] + [(5, 5), (None, 3), (4, None), (2000, 2000)] + [(1500, k) for k in range(1501, 1600)]
    assert found(spark, links) == union_find(links)


def test_a_long_chain_is_one_component(spark):
    names = [f"n{k:05d}" for k in range(10_001)]
    random.Random(4).shuffle(names)
    got = found(spark, list(zip(names, names[1:])), "string")
    assert len(got) == len(names) and set(got.values()) == {"n00000"}


def test_no_links(spark):
    assert found(spark, []) == {}
