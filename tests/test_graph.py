"""Connected components on graphs that are hard for label passing."""

import random

from placetrail.operators.graph import connected_components


def test_long_shuffled_chain_is_one_component(spark):
    ids = [f"{i:05d}" for i in range(2000)]
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "user_left string, user_right string")
    got = connected_components(edges).collect()
    assert len(got) == 2000
    assert {(r.component, r.size) for r in got} == {("00000", 2000)}


def test_loops_nulls_and_repeats(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("a", "b"), ("c", "c"), (None, "d"), ("x", "y"), ("z", "y")],
        "user_left string, user_right string")
    got = {r.user_id: (r.component, r.size) for r in connected_components(edges).collect()}
    assert got == {"a": ("a", 2), "b": ("a", 2), "x": ("x", 3), "y": ("x", 3), "z": ("x", 3)}
