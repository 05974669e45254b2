"""Tests for the graph, co-occurrence and similarity operators against brute-force references."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from starload.operators.components import connected_components
from starload.operators.cooccurrence import pair_counts
from starload.operators.near_texts import find_similar_pairs
from starload.operators.neighbours import nearest_neighbours
from tests.properties import edit_distance
from tests.support import assert_same_rows, rows_of, table


def test_long_shuffled_chain_and_hub_each_form_one_component(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        (node, f"link {i}") for i, pair in enumerate(pairwise(chain)) for node in pair
    ]
    edges += [(node, "hub") for node in range(500, 700)]
    edges += [(900, None), (901, None)]
    components = connected_components(
        table(spark, "member int, via string", edges), "member", "via"
    )
    expected = [
        *((node, 0) for node in chain),
        *((node, 500) for node in range(500, 700)),
    ]
    assert_same_rows(components, [*expected, (900, 900), (901, 901)])


def test_random_graph_components_match_brute_force(huge):
    rng = Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    roots = {node: node for node, _ in edges}
    for (a, via_a), (b, via_b) in combinations(edges, 2):
        if via_a == via_b:
            merged = {roots[a], roots[b]}
            roots = {
                n: min(merged) if root in merged else root for n, root in roots.items()
            }
    components = connected_components(
        table(huge, "member int, via int", edges), "member", "via"
    )
    assert_same_rows(components, list(roots.items()))


def test_finds_all_similar_pairs_at_any_length(any_size):
    rng = Random(4)
    alphabet = "aabcdefghijkl é\N{AUTOMOBILE}"

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos] + rng.choice(["", rng.choice(alphabet)]) + text[pos + pos % 2 :]
        )

    originals = [
        "".join(rng.choices(alphabet, k=n)) for n in (0, 1, 3, 20, 62, 64, 65, 67, 300)
    ]
    texts = set()
    for text in [*originals, "a" * 64, "ab" * 10]:
        texts |= {text, *(apply_random_edit(text) for _ in range(4))}
        texts |= {apply_random_edit(apply_random_edit(text)) for _ in range(8)}
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    actual = find_similar_pairs(
        table(any_size, "name string", zip([*texts, *texts, None])), "name"
    )
    assert_same_rows(actual, [pair for pair in distances if pair[2] <= 2])


@pytest.mark.parametrize("items_per_tile", [3, 1024])
def test_pair_counts_match_brute_force(spark, items_per_tile):
    rng = Random(5)
    items = [*"abcdefgh", "", "\uffee", "\N{AUTOMOBILE}"]
    baskets = [items, [], *(rng.sample(items, rng.randrange(6)) for _ in range(80))]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual = pair_counts(
        table(spark, "items array<string>", zip(baskets)), "items", items_per_tile
    )
    assert_same_rows(actual, [(*pair, count) for pair, count in counts.items()])


def test_finds_neighbours_when_item_count_far_exceeds_block_size(spark):
    # Items have a cluster feature and a low-weight unique feature. A third share one cluster.
    clusters = {str(item): max(item % 30, 9) for item in range(600)}
    weights = [(item, f"kind {cluster}", 10) for item, cluster in clusters.items()]
    weights += [(item, item, 1) for item in clusters]
    vectors = table(spark, "item string, feature string, weight int", weights)
    neighbours = nearest_neighbours(vectors, 3, block_size=32)
    ((n_pairs, min_similarity),) = rows_of(
        neighbours.agg(F.count("rank"), F.min("similarity"))
    )
    assert (n_pairs, min_similarity) == (3 * 600, pytest.approx(100 / 101))
