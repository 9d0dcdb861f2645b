"""Connected groups of chains, hubs and odd links."""

from __future__ import annotations

import random

from textloom.operators.components import connected_groups
from textloom.plans.common import materialize


def test_groups_of_a_shuffled_chain_and_a_hub(spark, scratch):
    chain = random.Random(3).sample(range(1, 61), 60)
    links = [*zip(chain, chain[1:]), *[(100 + i, 100) for i in range(30)], (200, 200), (None, 5)]
    found = connected_groups(spark.createDataFrame(links, "u bigint, v bigint"), lambda df, name: materialize(df, f"{scratch}/{name}"))
    assert dict(found.collect()) == {**dict.fromkeys(chain, 1), **dict.fromkeys(range(100, 130), 100), 200: 200}


def test_no_links_give_no_groups(spark, scratch):
    none = spark.createDataFrame([], "u bigint, v bigint")
    assert connected_groups(none, lambda df, name: materialize(df, f"{scratch}/{name}")).count() == 0
