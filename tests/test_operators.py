"""Test operators against brute-force results, using low thresholds to trigger all skew handling."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    first,
    last,
    lead,
    levenshtein,
    lit,
    sort_array,
)

from playmart.functions.columns import floor_div
from playmart.operators import baskets, graphs, sequences
from playmart.operators.aggregates import value_counts, with_group_total
from playmart.operators.baskets import find_frequent_itemsets
from playmart.operators.communities import louvain
from playmart.operators.fuzzy import match_within_one_edit
from playmart.operators.joins import lookup, union_all
from playmart.operators.keys import next_surrogate_key, with_surrogate_key
from playmart.operators.markov import compute_hitting_probabilities
from playmart.operators.ranking import most_frequent, top_k
from playmart.operators.sampling import sample_rows, sample_by_key
from playmart.operators.sequences import Next, Previous, RunningSum
from playmart.operators.similarity import choose_lsh_params, find_similar_sets
from playmart.session import create_local_df
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def series(spark):
    """Return keyed sequences with a hot key, a null key and long runs of null values."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "rare", None]),
            position,
            rng.choice([None] * 5 + [position % 7]),
        )
        for position in rng.sample(range(-300, 300), 200)
    ]
    return create_local_df(spark, rows, "key string, at bigint, value bigint")


def reference_window(df):
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    return df.select(
        "*",
        last("value", True).over(preceding_window),
        first("value", True).over(following_window),
        F.sum("value").over(window),
    ).collect()


MEASURES = {
    "before": Previous("value"),
    "after": Next("value"),
    "total": RunningSum("value"),
}


@pytest.mark.parametrize("width", [1, 13, 10_000])
def test_sliced_window_matches_native_window(series, width):
    actual_df = sequences.sliced_window(
        series, ["key"], ["at"], floor_div("at", width), **MEASURES
    )
    assert_same_rows(actual_df.collect(), reference_window(series))


def test_global_window_matches_native_window(series, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual_df = sequences.global_window(series, ["key"], ["at"], **MEASURES)
    assert_same_rows(actual_df.collect(), reference_window(series))


@pytest.mark.parametrize("width", [1, 13, 60])
def test_lead_values_cross_slice_boundaries(series, width):
    lead_cols = ["first", "second", "third"]
    window = Window.partitionBy("key").orderBy("at")
    slice_no = floor_div("at", width)
    actual_df = sequences.with_lead_values(
        series, ["key"], ["at"], slice_no, "value", lead_cols
    )
    expected_df = series.select(
        "*", *(lead("value", n).over(window) for n in (1, 2, 3))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_exact_median(spark):
    groups = {
        "one": [5],
        "even": [1, 2, 90, 91],
        "odd": [-9, 3, 40],
        "ties": [2, 7, 7, 7],
    }
    groups[None] = [1, 4]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = sequences.exact_median(
        create_local_df(spark, rows, "k string, v bigint"), ["k"], "v", 5
    )
    expected = [
        (k, len(values), float(statistics.median(values)))
        for k, values in groups.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


def test_gaps_are_filled_with_zeros(spark):
    counts_df = create_local_df(spark, [(-1, 4), (2, 6)], "day bigint, n bigint")
    filled_df = sequences.fill_gaps(counts_df, "day")
    assert sorted(filled_df.collect()) == [(-1, 4), (0, 0), (1, 0), (2, 6)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lookup_matches_native_join(spark, configure, how, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = create_local_df(
        spark, [(1, 0.0), (1, 0.0), (2, 1.5), (None, 0.0)], "a int, b float"
    )
    lookup_table = [
        (1, -0.0, "x"),
        (1, 0.0, "y"),
        (None, 0.0, "z"),
        (2**40, 1.5, "wide"),
    ]
    lookup_table = create_local_df(spark, lookup_table, "a bigint, b float, c string")
    actual_df = lookup(df, lookup_table, ["a", "b"], how)
    assert_same_rows(
        actual_df.collect(), df.join(lookup_table, ["a", "b"], how).collect()
    )


def test_group_total_preserves_null_group(spark):
    df = create_local_df(spark, [("a", 1), (None, 2), (None, 3)], "k string, v bigint")
    totals_df = with_group_total(df, ["k"], "v", "total")
    assert_same_rows(totals_df.collect(), [("a", 1, 1), (None, 2, 5), (None, 3, 5)])


def test_value_counts_aggregates_each_column_independently(spark):
    df = create_local_df(
        spark, [(1, "x", 5), (1, "x", 6), (1, None, 6)], "k int, a string, b int"
    )
    expected = [(1, "a", "x", None, 2), (1, "a", None, None, 1)]
    expected += [(1, "b", None, 5, 1), (1, "b", None, 6, 2)]
    assert_same_rows(value_counts(df, ["k"], ["a", "b"]).collect(), expected)


def test_top_k_is_sorted_and_ranked(spark):
    top_df = top_k(spark.range(50).repartition(4), [desc("id")], 3)
    assert top_df.collect() == [(49, 1), (48, 2), (47, 3)]


def test_most_frequent_breaks_ties_ascending_with_nulls_last(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (2, None), (2, None), (2, "a")]
    modes_df = most_frequent(
        create_local_df(spark, rows, "k int, v string"), ["k"], ["v"]
    )
    assert_same_rows(modes_df.collect(), [(1, "a"), (2, None)])


def test_surrogate_keys_are_unique_across_partitions_and_loads(spark):
    first_df = with_surrogate_key(spark.range(0, 100, numPartitions=5), "key")
    second_df = with_surrogate_key(
        spark.range(100), "key", next_surrogate_key(first_df, "key")
    )
    keys = [row.key for row in first_df.collect() + second_df.collect()]
    assert len(set(keys)) == 200 and min(keys) == 0


def test_sample_rows_is_uniform_with_skewed_partitions(spark):
    df = spark.range(0, 200, numPartitions=1).union(
        spark.range(200, 2000, numPartitions=1)
    )
    sampled_ids = [row.id for row in sample_rows(df, 500, seed=3).collect()]
    assert len(set(sampled_ids)) == 500
    assert all(
        25 <= n <= 75 for n in Counter(row_id // 200 for row_id in sampled_ids).values()
    )
    assert sample_rows(spark.range(4), 10).count() == 4


def test_sample_by_key_is_independent_of_other_rows(spark):
    def sample_keys(count: int, seed: int) -> set[int]:
        sample_df = sample_by_key(spark.range(count), "id", 0.1, seed)
        return {row.id for row in sample_df.collect()}

    assert abs(len(sample_keys(10_000, 1)) - 1000) <= 120
    assert (
        sample_keys(500, 1)
        == {key for key in sample_keys(10_000, 1) if key < 500}
        != sample_keys(500, 2)
    )


def test_fuzzy_join_returns_each_pair_within_one_edit_once(spark):
    texts = [
        "".join(p) for n in range(7) for p in itertools.product("a\U0001f319", repeat=n)
    ]
    texts += ["x" * 5000, "x" * 2500 + "y" + "x" * 2500, "y" + "x" * 4998 + "y"]
    for edit in ("q", "qz", "qq"):
        texts += ["z" * n + edit + "z" * (39 - n) for n in range(0, 40, 3)]
    left_df = create_local_df(
        spark, [(1, text) for text in texts], "block int, a string"
    )
    right_df = create_local_df(
        spark, [(n, t) for t in texts for n in (1, 2)], "block int, b string"
    )
    distances_df = left_df.join(right_df, "block").withColumn(
        "edits", levenshtein("a", "b")
    )
    actual_df = match_within_one_edit(left_df, "a", right_df, "b", ["block"])
    assert_same_rows(actual_df.collect(), distances_df.filter("edits <= 1").collect())


@pytest.mark.parametrize("min_support, tile_items", [(3, 2), (4, 100), (1, 3)])
def test_frequent_itemsets_match_brute_force_counts(spark, min_support, tile_items):
    rng = random.Random(2)
    sizes = [12, 10, 9, 7, 5, 5, 4, 2, 1] + [3] * 70
    basket_items = [sorted(rng.sample(range(12), size)) for size in sizes]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(basket_items)
        for item in basket
    ]
    basket_items_df = create_local_df(spark, rows, "basket int, item int")
    itemset_dfs = find_frequent_itemsets(
        basket_items_df, ["basket"], "item", min_support, 4, tile_items
    )
    for size, itemsets_df in enumerate(itemset_dfs, 1):
        counts = Counter(
            c for basket in basket_items for c in itertools.combinations(basket, size)
        )
        assert_same_rows(
            itemsets_df.collect(),
            [(*c, n) for c, n in counts.items() if n >= min_support],
        )


def test_large_baskets_count_toward_support_without_pair_expansion(spark):
    def make_basket_df(basket_id: int, start: int, end: int):
        return spark.range(start, end).select(lit(basket_id).alias("basket"), "id")

    large_baskets = [
        make_basket_df(0, 0, 200_000),
        *(make_basket_df(n + 1, n * 50_000, (n + 1) * 50_000) for n in range(4)),
    ]
    singleton_baskets_df = spark.range(200_000).select(
        (col("id") + 10).alias("basket"), "id"
    )
    basket_items_df = union_all(
        [
            *large_baskets,
            make_basket_df(5, 7, 9),
            make_basket_df(6, 49_999, 50_001),
            singleton_baskets_df,
        ]
    )
    _, pairs_df = find_frequent_itemsets(basket_items_df, ["basket"], "id", 3, 2)
    assert pairs_df.collect() == [(7, 8, 3)]


def test_disjoint_large_baskets_generate_no_candidate_pairs(spark, monkeypatch):
    original_grow = baskets._grow
    candidate_counts = []

    def spy_on_grow(*args):
        candidate_counts.append((candidates_df := original_grow(*args)).count())
        return candidates_df

    monkeypatch.setattr(baskets, "_grow", spy_on_grow)
    items_df = spark.range(500 * 200)
    basket_exprs = ("id div 200", "-1 - id", "1000 + id")
    basket_items_df = union_all(
        items_df.selectExpr(f"{expr} AS basket", "id") for expr in basket_exprs
    )
    singletons_df, pairs_df = find_frequent_itemsets(
        basket_items_df, ["basket"], "id", 3, 2
    )
    assert (singletons_df.count(), pairs_df.count(), candidate_counts) == (
        100_000,
        0,
        [0],
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(4).sample(range(400), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((n, star[0]) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    components_df = graphs.connected_components(
        create_local_df(spark, edges * 2, "source int, target int")
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_same_rows(components_df.collect(), expected)


def test_page_rank_matches_power_iteration(spark):
    weights = np.random.default_rng(5).integers(0, 4, (9, 9))
    weights[7:] = weights[:, 8] = 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(9, 1 / 9) for row in weights]
    )
    expected = np.full(9, 1 / 9)
    for _ in range(7):
        expected = 0.15 / 9 + 0.85 * expected @ transition_matrix
    edges = create_local_df(spark, edges, "source bigint, target bigint, weight bigint")
    scores_df = graphs.page_rank(
        spark.range(9).toDF("node"), edges, 7, links_per_tile=2
    )
    assert_same_rows(scores_df.collect(), enumerate(expected.tolist()))


def test_louvain_finds_cliques_connected_by_single_edges(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [
        (*pair, 1.0) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [(clique[0], (clique[0] + 7) % 30, 1.0) for clique in cliques] + [
        (40, 41, 1.0)
    ]
    communities_df = louvain(
        create_local_df(spark, edges, "source int, target int, weight double")
    )
    groups = (
        communities_df.groupBy("community")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in groups) == [*map(list, cliques), [40, 41]]


@pytest.mark.parametrize("states, ending", [(5, 1e-4), (70, 0.1)])
def test_hitting_probabilities_match_linear_system_solution(spark, states, ending):
    transition_matrix = np.random.default_rng(states).random((states, states + 2))
    transition_matrix[:, states:] *= ending * states
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    state_names = [*map(str, range(states)), "goal", "trap"]
    transitions = [
        (state_names[a], state_names[b], float(prob))
        for (a, b), prob in np.ndenumerate(transition_matrix)
    ]
    transitions += [("trap", "trap", 0.5), ("trap", None, 0.5)]
    transitions_df = create_local_df(
        spark, transitions, "state string, next_state string, share double"
    )
    actual = dict(compute_hitting_probabilities(transitions_df, "goal").collect())
    expected = np.linalg.solve(
        np.eye(states) - transition_matrix[:, :states], transition_matrix[:, states]
    )
    assert [actual[name] for name in state_names[:states]] == pytest.approx(
        expected, rel=1e-9
    )
    assert actual["trap"] == 0


def test_hitting_probabilities_match_closed_form_solution(spark):
    transitions = [
        ("a", "b", 0.1),
        ("a", None, 0.9),
        ("b", "a", 0.01),
        ("b", "goal", 0.5),
        ("b", "lost", 0.49),
        ("goal", "a", 1.0),
        ("lost", None, 1.0),
    ]
    transitions_df = create_local_df(
        spark, transitions, "state string, next_state string, share double"
    )
    prob_from_b = 0.5 / (1 - 0.001)
    assert_same_rows(
        compute_hitting_probabilities(transitions_df, "goal").collect(),
        [("a", 0.1 * prob_from_b), ("b", prob_from_b), ("goal", 1.0), ("lost", 0.0)],
    )


def test_similar_sets_have_exact_jaccard_scores_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr("playmart.operators.similarity._OWNERS_PER_TILE", 2)
    rng = random.Random(6)
    sets = {f"loose{n}": set(rng.sample(range(300), 15)) for n in range(40)}
    sets |= {f"close{n}": set(rng.sample(range(24), 16)) for n in range(20)}
    sets |= {f"twin{n}": sets["close0"] for n in range(3)} | {
        "tiny1": {1},
        "tiny2": {1},
    }
    rows = [(set_id, item) for set_id, items in sets.items() for item in items] * 2
    actual = find_similar_sets(
        create_local_df(spark, rows, "who string, item int"), "who", ["item"], 0.5, 10
    )
    actual = [tuple(row) for row in actual.collect()]
    pairs = itertools.combinations(
        sorted((k, v) for k, v in sets.items() if len(v) >= 10), 2
    )
    expected = {(a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in pairs}
    expected = {pair for pair in expected if pair[3] >= 0.5}
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 100


def test_lsh_band_size_grows_with_set_count_and_meets_target_recall():
    lsh_params = [
        choose_lsh_params(num_sets, 0.5, 0.99) for num_sets in (0, 10**3, 10**6, 10**9)
    ]
    assert [band_size for band_size, _ in lsh_params] == [3, 3, 5, 7]
    assert all(
        1 - (1 - 0.5**band_size) ** num_bands >= 0.99
        for band_size, num_bands in lsh_params
    )
