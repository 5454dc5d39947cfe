"""Test generic operators against Python reference implementations, using multiple partitions and a skewed key."""

from collections import Counter
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from scorebook.operators import joins
from scorebook.operators.constraints import profile_ids, key_report
from scorebook.operators.graphs import MessagePassingGraph, connected_components
from scorebook.operators.history import with_history
from scorebook.operators.joins import (
    DimensionRole,
    fits_in_broadcast,
    lookup_join,
    lookup_by_block,
    lookup_role_ids,
    salted_lookup_join,
    with_group_totals,
)
from scorebook.operators.numbering import (
    COPIES_PER_CHUNK,
    number_duplicates,
    with_row_number,
    with_prefix_sums,
)
from scorebook.operators.similarity import edit_distance_self_join
from scorebook.schemas.spec import TableSpec, bigints
from tests.support.frames import to_multiset, df_from_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    words = [
        f"{prefix}{number}"
        for number in range(300)
        for prefix in ("a", "Z", "é", "😀", "ｚ")
    ]
    df = df_from_tuples(spark, "word string", zip(words, strict=True)).repartition(
        partitions
    )
    numbered_df = with_row_number(df, ["word"], "n", start=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert to_multiset(numbered_df) == to_multiset(enumerate(sorted(words), start=10))


def test_exclusive_prefix_sums_carry_across_blocks(spark):
    weights = Random(1).choices([0, 0, 1, 250], k=500)
    df = df_from_tuples(spark, "id bigint, weight bigint", enumerate(weights))
    totals_df = with_prefix_sums(df, ["id"], {"before": F.col("weight")})
    assert to_multiset(totals_df) == to_multiset(
        zip(range(500), weights, accumulate(weights[:-1], initial=0), strict=True)
    )


@pytest.mark.parametrize("copies", [3, 10 * COPIES_PER_CHUNK + 1])
def test_duplicates_are_numbered_and_hot_key_is_split_across_partitions(spark, copies):
    df = df_from_tuples(
        spark,
        "key string, payload array<int>",
        [("hot", [1])] * copies + [("cold", None)],
    )
    numbered_df = number_duplicates(df, ["key"], copies).withColumn(
        "task", F.spark_partition_id()
    )
    expected = [("hot", [1], copy) for copy in range(copies)] + [("cold", None, 0)]
    assert to_multiset(numbered_df.select("key", "payload", "copy")) == to_multiset(
        expected
    )
    assert max(to_multiset(numbered_df.select("task")).values()) <= max(
        COPIES_PER_CHUNK, copies / 2
    )


def test_history_carries_across_periods_of_any_size(spark):
    rng = Random(2)
    timestamps = sorted(rng.sample(range(900), 250))
    rows = [
        (rng.choice("aaabc"), timestamp, rng.randint(-5, 50))
        for timestamp in timestamps
    ]
    history_df = with_history(
        df_from_tuples(spark, "key string, moment bigint, value bigint", rows),
        ["key"],
        ["moment"],
        F.expr("moment DIV 20"),
        totals={"total": F.col("value")},
        recent={"latest": (F.col("value"), 4)},
    )
    expected = []
    for index, row in enumerate(rows):
        prior_values = [value for key, _, value in rows[:index] if key == row[0]]
        expected.append((*row, sum(prior_values), prior_values[-4:]))
    assert to_multiset(history_df) == to_multiset(expected)


def test_group_totals_treat_null_as_a_key(spark):
    rows = [
        (key, id_)
        for id_, key in enumerate(Random(3).choices([None, None, "a", "b"], k=3000))
    ]
    sizes = Counter(key for key, _ in rows)
    first_ids = dict(reversed(rows))
    totals_df = with_group_totals(
        df_from_tuples(spark, "key string, id bigint", rows),
        ["key"],
        ["id"],
        {"size": F.lit(1)},
        {"first": F.col("id")},
    )
    assert to_multiset(totals_df) == to_multiset(
        (key, id_, sizes[key], first_ids[key]) for key, id_ in rows
    )


@pytest.fixture
def named_rows(spark):
    rng = Random(4)
    rows = [
        (id_, *rng.choices([*"xxyz?", None], k=2))
        for id_ in rng.sample(range(-2000, 2000), 900)
    ]
    return df_from_tuples(spark, "id bigint, a string, b string", rows)


@pytest.fixture
def codes(spark):
    return df_from_tuples(
        spark,
        "name string, code bigint",
        [("x", 1), ("y", 2), ("y", 3), ("z", None), (None, 4)],
    )


def test_lookup_by_block_matches_regular_joins(named_rows, codes):
    keys = {f"found_{role}": F.struct(F.col(role).alias("name")) for role in "ab"}
    lookup_df = codes.select("name", F.struct("code").alias("answer"))
    actual_df = lookup_by_block(
        named_rows, "id", keys, lambda keys_df: keys_df.join(lookup_df, "name")
    )
    actual_df = actual_df.withColumn("code_a", F.explode("found_a.code")).withColumn(
        "code_b", F.explode_outer("found_b.code")
    )
    expected_df = lookup_join(named_rows, codes, {"a": "name"}, {"code_a": "code"})
    expected_df = lookup_join(
        expected_df, codes, {"b": "name"}, {"code_b": "code"}, "left"
    )
    assert to_multiset(actual_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_regular_join(named_rows, codes, how):
    expected_df = lookup_join(named_rows, codes, {"a": "name"}, {"code": "code"}, how)
    actual_df = salted_lookup_join(
        named_rows, codes, {"a": "name"}, {"code": "code"}, ["id"], how
    )
    assert to_multiset(actual_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )


def test_lookup_role_ids_matches_one_join_per_role(named_rows, codes):
    dim_df = codes.filter("NOT code <=> 3")
    expected_df = named_rows
    for role in "ab":
        expected_df = lookup_join(
            expected_df, dim_df, {role: "name"}, {f"code_{role}": "code"}, "left"
        )
    roles = {
        f"code_{role}": DimensionRole(dim_df, {role: "name"}, "code") for role in "ab"
    }
    assert to_multiset(
        lookup_role_ids(named_rows, "id", roles).select(expected_df.columns)
    ) == to_multiset(expected_df)


def test_broadcast_requires_measured_size_within_limit(spark, monkeypatch):
    small_df, large_df = (
        df_from_tuples(spark, "text string", [("x" * size,)]) for size in (10, 2000)
    )
    assert not fits_in_broadcast(small_df)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert fits_in_broadcast(small_df) and not fits_in_broadcast(small_df, large_df)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_with_or_without_skewed_segments(
    spark, edits
):
    rng = Random(5)
    skewed_texts = {
        "".join(rng.choices("abcdefgh", k=rng.randint(3, 4))) + "stadium"
        for _ in range(260)
    }
    short_texts = {"".join(rng.choices("ab", k=rng.randint(1, 8))) for _ in range(60)}
    base = "".join(rng.choices("abcdef", k=200))
    long_texts = {base, base[1:], base[3:], "x" + base[:-1]}
    long_texts |= {base[:60] + "xx" + base[60:], base[:50] + base[51:140] + base[141:]}
    blocks = {
        "busy": skewed_texts,
        "quiet": short_texts | long_texts | {min(skewed_texts)},
    }
    texts_df = df_from_tuples(
        spark,
        "block string, text string",
        [(block, text) for block in blocks for text in blocks[block]],
    )
    expected = [
        (block, *pair, distance)
        for block in blocks
        for pair in combinations(sorted(blocks[block]), 2)
        if (distance := edit_distance(*pair)) <= edits
    ]
    assert to_multiset(edit_distance_self_join(texts_df, edits)) == to_multiset(
        expected
    )


def test_connected_components_handles_long_chain_and_hub(spark):
    groups = [
        [f"chain{n}" for n in range(600)],
        ["hub", *(f"spoke{n}" for n in range(300))],
    ]
    groups += [[""], ["x", "y"], ["x\0z"]]
    edges = [
        *pairwise(groups[0]),
        *(("hub", spoke) for spoke in groups[1]),
        ("", ""),
        ("y", "x"),
        ("x\0z", "x\0z"),
    ]
    components_df = connected_components(
        df_from_tuples(spark, "source string, target string", edges)
    )
    actual = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(map(sorted, groups))
    assert all(component in nodes for component, nodes in actual)


def test_splitting_high_degree_node_preserves_messages(spark):
    values = {str(number): float(number) for number in range(40)}
    edges = {
        edge for node in values for edge in (("0", node), (node, "0"), (node, node))
    }
    graph = MessagePassingGraph(
        df_from_tuples(spark, "source string, target string", edges), links_per_task=6
    )
    messages_df = graph.exchange(
        df_from_tuples(spark, "node string, value double", values.items()), "value"
    )
    expected = [
        (source, target, values[source], values[target]) for source, target in edges
    ]
    assert to_multiset(
        messages_df.select("source", "target", "value", "own")
    ) == to_multiset(expected)


def test_key_report_counts_duplicates_and_orphans(spark):
    parent = TableSpec("test", "parent", bigints("id"), key="id")
    child = TableSpec(
        "test",
        "child",
        bigints("first", "second"),
        parents={"first": parent, "second": parent},
    )
    tables = {
        parent: df_from_tuples(spark, parent.schema, [(1,), (1,), (1,), (2,)]),
        child: df_from_tuples(spark, child.schema, [(1, 9), (2, 9), (None, 8), (1, 1)]),
    }
    assert to_multiset(key_report(tables)) == to_multiset(
        [
            ("primary_key", "parent", "id", 2),
            ("foreign_key", "child", "first", 0),
            ("foreign_key", "child", "second", 3),
        ]
    )


def test_id_profiles_are_exact(spark):
    ids = [*Random(6).choices(range(-200, 200), k=700), 2**63 - 1, -(2**63)]
    df = df_from_tuples(spark, "id bigint", zip([*ids, None], strict=True))
    full_spec, empty_spec = (
        TableSpec("test", name, bigints("id")) for name in ("full", "empty")
    )
    profiles_df = profile_ids({full_spec: df, empty_spec: df.filter("false")})
    assert to_multiset(profiles_df) == to_multiset(
        [("full", len(ids) + 1, len(set(ids)), max(ids)), ("empty", 0, 0, None)]
    )


def test_lookup_by_block_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr("scorebook.operators.sizing.ROWS_PER_TASK", 4000)
    keys = {"found": F.struct((F.col("id") % 3).alias("name"))}
    result_df = lookup_by_block(
        spark.range(160_000),
        "id",
        keys,
        lambda keys_df: keys_df.withColumn("answer", F.col("name")),
    )
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("count_if(found = array(id % 3))")
    )
    _, sizes, matched_counts = zip(*partition_stats_df.collect(), strict=True)
    assert sum(sizes) == sum(matched_counts) == 160_000 and max(sizes) <= 10_000
