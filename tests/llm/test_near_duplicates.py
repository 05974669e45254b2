"""Tests for text and vector near-duplicate clustering against a brute-force all-pairs reference."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm import (
    Forest,
    dedup_embeddings,
    drop_near_duplicates,
    jaccard_join,
    links,
)
from starload.llm.batches import rebatch_by_key
from starload.llm.jobs import near_duplicate_documents, near_duplicate_embeddings
from starload.llm.lattice_dedup import (
    LatticeTables,
    nearest_lattice_points,
    neighbour_steps,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCS,
    ascii_lower,
    doc,
    documents,
    replace_words,
    prose,
    split_words,
)
from tests.support import (
    assert_same_rows,
    query_duckdb,
    rows_of,
    shared_tables_dir,
    table,
)


def expected_clusters(ids, edges):
    """Return each id, its degree, its connected component's minimum id, and whether it is that id."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {None: None}
    for root in sorted(neighbours.keys() - {None}):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - roots.keys()
            )
    return [
        (node, len(neighbours[node]), roots[node], roots[node] == node)
        for node in neighbours
    ]


def expected_text_clusters(rows):
    shingles = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None and (words := split_words(ascii_lower(text))):
            starts = range(max(len(words) - 4, 1))
            shingles[doc_id] = {" ".join(words[start : start + 5]) for start in starts}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return expected_clusters([row[0] for row in rows], edges)


def expected_vector_clusters(rows):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if all(map(math.isfinite, vector)) and any(vector)
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [
        (src, dst) for (src, a), (dst, b) in pairs if len(a) == len(b) and a @ b >= 0.9
    ]
    return expected_clusters([row[0] for row in rows], edges)


LONG_WORDS = split_words(prose("chain", 600))
TEXTS = [
    *EDGE_CASE_DOCS,
    doc(9100, replace_words(EDGE_CASE_DOCS[4][1], 300, "long")),
    doc(9101, "ONE"),
    *(doc(n, replace_words(prose("group", 200), n % 5, n)) for n in range(120)),
    # A transitive chain whose ends do not overlap, and pairs at and just below the threshold.
    *(doc(300 - n, " ".join(LONG_WORDS[8 * n : 8 * n + 100])) for n in range(60)),
    *(
        doc(1000 + size, " ".join(split_words(prose("edge"))[:size]))
        for size in (104, 84, 83)
    ),
    *(doc(500 + n, f"{prose('passage', 70)} {prose(n, 30)}") for n in range(60)),
]


@pytest.mark.parametrize(("session", "block"), [("spark", 512), ("huge", 16)])
def test_text_clusters_match_brute_force(request, session, block):
    docs = documents(request.getfixturevalue(session), TEXTS, clashing=True)
    assert_same_rows(
        jaccard_join(docs, Forest(block_documents=block)), expected_text_clusters(TEXTS)
    )


def test_large_near_duplicate_cluster_is_linked_without_tiles(spark, monkeypatch):
    def spy_on_tiles(df):
        tiles = original_tiles(df)
        tile_counts.append(tiles.count())
        return tiles

    original_tiles, tile_counts = links._tiles, []
    monkeypatch.setattr(links, "_tiles", spy_on_tiles)
    docs = documents(spark, (doc(n, f"{prose('template')} {n}") for n in range(2000)))
    result = jaccard_join(docs).groupBy("n_links", "class_id").count()
    assert rows_of(result) == [(1999, 0, 2000)] and tile_counts == [0]


def test_keeps_one_document_per_cluster(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *(doc(n, replace_words(prose(n // 3, 300), 1, n)) for n in range(30)),
    ]
    canonical_ids = {
        doc_id
        for doc_id, _, _, is_canonical in expected_text_clusters(rows)
        if is_canonical
    }
    expected = [
        (*row, *CLASHING_COLUMNS) for row in set(rows) if row[0] in canonical_ids
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows, clashing=True)), expected
    )


def test_prefixes_are_shortened_only_as_needed_for_recall():
    forest = Forest()
    close, mixed, borderline = map(
        forest.depths, [{0.99: 1}, {0.99: 50, 0.8: 1}, {0.8: 1}]
    )
    assert set(close) == {8} and sum(close) > sum(mixed) > sum(borderline)
    assert math.prod(1 - 0.8**depth for depth in borderline) <= 1 - forest.recall


def test_rebatch_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3], [4], [4])
    ]
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert groups == [[1], [2, 2, 2], [3], [4, 4]]


def test_text_job_matches_brute_force(spark):
    data_dir = shared_tables_dir("sf0.01")
    rows = rows_of(query_duckdb(data_dir, "SELECT doc_id, text FROM documents"))
    assert_same_rows(
        near_duplicate_documents(spark, data_dir), expected_text_clusters(rows)
    )


def vectors_at_cosine(unit_vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity."""
    noise = rng.normal(size=unit_vectors.shape)
    noise -= unit_vectors * (noise * unit_vectors).sum(1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize_vectors(noise)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert neighbour_steps().shape == (240, 8)
    assert (nearest.sum(1) % 2 == 0).all() and (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ neighbour_steps().T <= 1).all()


@pytest.mark.parametrize("table_size", [100, 10**6])
def test_pairs_at_threshold_meet_target_recall(table_size):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    neighbours = vectors_at_cosine(vectors, 0.9, rng)
    tables = LatticeTables.sized_for(table_size, 0.9, 0.95, 0.1)
    collided = np.zeros(2000, bool)
    for table_index in range(tables.count):
        left = tables.cells(vectors, table_index)
        right = tables.cells(neighbours, table_index)
        collided |= (left[:, :, None] == right[:, None, :]).any(axis=(1, 2))
    assert collided.mean() >= 0.93


@pytest.mark.parametrize(("session", "block"), [("spark", 512), ("huge", 16)])
def test_vector_clusters_match_brute_force(request, session, block):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(100, 24)))
    vectors = [
        *base_vectors,
        *(5 * vectors_at_cosine(base_vectors[:20], 0.9001, rng)),
        *vectors_at_cosine(base_vectors[20:40], 0.8999, rng),
        *vectors_at_cosine(base_vectors[[40] * 70], 0.98, rng),
        *base_vectors[[41] * 30],
        1e300 * base_vectors[42],
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0],
    ] * 2
    rows = list(enumerate([*(vector.tolist() for vector in vectors), *edge_cases], -5))
    rows += [rows[0], (None, rows[1][1])]
    df = table(
        request.getfixturevalue(session), "vec_id bigint, embedding array<double>", rows
    )
    clashing_df = df.coalesce(3).withColumns(
        dict.fromkeys(["item", "id", "payload"], F.lit("x"))
    )
    assert_same_rows(
        dedup_embeddings(clashing_df, block_vectors=block),
        expected_vector_clusters(rows),
    )


def test_vector_job_matches_brute_force(spark):
    data_dir = shared_tables_dir("sf0.001")
    rows = rows_of(query_duckdb(data_dir, "SELECT vec_id, embedding FROM embeddings"))
    assert_same_rows(
        near_duplicate_embeddings(spark, data_dir), expected_vector_clusters(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert (
        dedup_embeddings(
            table(spark, "vec_id bigint, embedding array<float>", [])
        ).count()
        == 0
    )
