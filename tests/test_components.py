"""Connected components of chains far longer than any fixed number of rounds."""

import random

from starlayout.operators.graph import connected_components, link_components


def test_long_shuffled_chain_is_one_component(spark):
    order = list(range(3000))
    random.Random(5).shuffle(order)
    links = list(zip(order[:-1], order[1:], strict=True)) + [(5000, 5001)]
    found = link_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {row.node: row.component for row in found} == dict.fromkeys(order, 0) | {5000: 5000, 5001: 5000}


def test_members_without_company_stand_alone(spark):
    rows = [("b", 1), ("a", 1), ("c", 2), (None, 2), ("d", None)]
    found = connected_components(spark.createDataFrame(rows, "who string, hub int"), "who", "hub")
    assert {(r.who, r.component) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")}


def test_no_links_give_no_labels(spark):
    assert link_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
