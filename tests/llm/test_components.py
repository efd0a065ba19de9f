"""Components against a plain union of sets, and what their tables cost later steps."""

import random

from strata.llm.components import LEAST_PARTS, connected_components


def union(links):
    """The smallest id reachable from every linked id."""
    root = {}

    def of(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((of(a), of(b)))
            root[high] = low
    return {x: of(x) for x in root}


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: r.component for r in rows}


def test_components_of_chains_hubs_and_random_links(spark):
    pick = random.Random(3)
    chain = list(range(1000, 1060))
    pick.shuffle(chain)
    links = list(zip(chain, chain[1:]))
    links += [(5000, x) for x in range(4000, 4200)] + [(-7, x) for x in range(6000, 6100)]
    links += [(pick.randrange(300), pick.randrange(300)) for _ in range(170)]
    links += [(9, None), (None, None), (77_777, 77_777), links[0], links[0][::-1]]
    assert found(spark, links) == union(links)
    assert found(spark, [(1, 1), (None, 2)]) == {}


def test_many_shuffle_partitions_do_not_multiply_the_parts_of_small_components(spark):
    held = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    for k, v in held.items():
        spark.conf.set(k, v)
    try:
        links = spark.range(40).selectExpr("id as a", "id + 1 as b")
        assert connected_components(links).rdd.getNumPartitions() <= LEAST_PARTS
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
