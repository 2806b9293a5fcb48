"""Component search: long paths in any id order, hubs, and odd edges."""

import random

import pytest

from trendlens.operators.graph import component_labels, connected_components


@pytest.mark.parametrize("order", ["falling", "random"])
@pytest.mark.parametrize("length", [100, 10_000])
def test_long_path_is_one_component(spark, order, length):
    ids = list(range(length, 0, -1))
    if order == "random":
        random.Random(7).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    labels = component_labels(edges).collect()
    assert len(labels) == length and {r.label for r in labels} == {1}


def test_hub_loops_nulls_and_lone_nodes(spark):
    rows = [(5, n) for n in range(10, 400)] + [(3, 3), (None, 4), (8, 9), (9, 8)]
    got = connected_components(spark.range(3, 12), spark.createDataFrame(rows, "src long, dst long"))
    assert {r.id: r.component for r in got.collect()} == {
        3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 5, 11: 5}
