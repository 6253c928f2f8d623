"""Compare the distributed algorithms with brute-force results on random rows with hot keys and nulls."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from giftferry.operators.graph import connected_components, resolve_pointer_chains
from giftferry.operators.ranking import (
    HOT_GROUP_ROWS,
    assign_ordinals,
    add_group_row_number,
    assign_range_slices,
)
from tests.support import assert_same_rows, configured, make_df


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small tables keep multiple shuffle partitions."""
    with configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 9,
        },
    ):
        yield


def make_skewed_rows(count, seed):
    rng = random.Random(seed)
    return [
        (n, rng.choice(["hot", "hot", "a", "z", None]), rng.choice([None, *range(12)]))
        for n in range(count)
    ]


def nulls_first_key(value):
    return (value is not None, value)


@pytest.mark.parametrize("hot_rows", [10, HOT_GROUP_ROWS])
def test_add_group_row_number(spark, many_slices, hot_rows):
    rows = make_skewed_rows(400, 1)
    group_counts = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (nulls_first_key(row[2]), -row[0])):
        group_counts[row[1]] += 1
        expected.append((*row, group_counts[row[1]]))
    numbered_df = add_group_row_number(
        make_df(spark, "id int, k string, t int", rows),
        "k",
        ["t", F.desc("id")],
        "seq",
        hot_rows,
    )
    assert numbered_df.dtypes[-1] == ("seq", "bigint")
    assert_same_rows(numbered_df.collect(), expected)


def test_hot_group_is_split_into_balanced_slices(spark, many_slices):
    df = make_df(spark, "id int, k string", [(n, "hot") for n in range(900)])
    sizes = Counter(
        row["_slice"] for row in assign_range_slices(df, "k", ["id"]).collect()
    )
    assert len(sizes) == 9 and max(sizes.values()) < 200


@pytest.mark.parametrize("count", [0, 300])
def test_assign_ordinals(spark, many_slices, count):
    keys = [f"é{n * 7919 % 1000}" for n in range(count)]
    numbered_df = assign_ordinals(
        make_df(spark, "k string", [(key,) for key in keys]).repartition(3), ["k"], "n"
    )
    assert_same_rows(
        numbered_df.collect(), [(key, n) for n, key in enumerate(sorted(keys), start=1)]
    )


def test_connected_components(spark):
    rng = random.Random(4)
    path = [(n, n + 1) for n in range(150)]
    star = [(300, n) for n in range(200, 300)]
    cycle = [(400, 401), (401, 402), (402, 400)]
    random_edges = [rng.sample(range(500, 620), 2) for _ in range(80)]
    edges = [(f"{a:03}", f"{b:03}") for a, b in path + star + cycle + random_edges]

    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    components = {node: {node} for node in neighbours}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    ignored_edges = [("999", "999"), ("000", None), *((b, a) for a, b in edges[:50])]
    result = connected_components(
        make_df(spark, "x string, y string", edges + ignored_edges), "x", "y"
    )
    assert_same_rows(
        result.collect(),
        [
            (n, min(members), len(members), len(neighbours[n]))
            for n, members in components.items()
        ],
    )


def test_graphs_without_edges(spark):
    empty_df = make_df(spark, "x bigint, y bigint", [])
    assert connected_components(empty_df, "x", "y").isEmpty()
    assert resolve_pointer_chains(empty_df, "x", "y").isEmpty()


def test_resolve_pointer_chains(spark):
    rng = random.Random(5)
    chain = {n: n + 1 for n in range(70)}
    cycle = {100 + n: 100 + (n + 1) % 7 for n in range(7)}
    pointers = {
        **chain,
        **cycle,
        110: 110,
        111: 103,
        **{n: rng.randrange(200, 330) for n in range(200, 300)},
    }

    def find_root(node):
        for hops in range(1, len(pointers) + 1):
            node = pointers[node]
            if node not in pointers:
                return node, hops
        return None, None

    result = resolve_pointer_chains(
        make_df(spark, "x bigint, y bigint", pointers.items()), "x", "y"
    )
    assert_same_rows(result.collect(), [(node, *find_root(node)) for node in pointers])


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("aé🎓", k=rng.randrange(6))) for _ in range(count)]
