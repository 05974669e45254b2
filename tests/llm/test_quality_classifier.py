"""Tests for the quality classifier: held-out accuracy and host/path priors on borderline texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm import classify_quality, fit_text_model
from starload.llm.jobs import read_documents
from starload.llm.quality_classifier import text_features, url_host, url_section
from starload.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_DOCS, doc, documents, prose
from tests.support import rows_of, shared_tables_dir, table

LABEL_SCHEMA = "doc_id bigint, quality int"
BORDERLINE_TEXT = "Maybe 12 worth 34 reading, maybe not"


def junk(seed):
    return prose(seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(40)), *map(junk, range(40)), *[BORDERLINE_TEXT] * 40]
    labels = enumerate([1] * 40 + [0] * 40 + [0, 1] * 20)
    edge_case_labels = [(None, 1), (0, None), (0, 1), (777, 0)]
    docs = documents(spark, (doc(*pair) for pair in enumerate(texts)), clashing=True)
    return fit_text_model(
        docs, table(spark, LABEL_SCHEMA, [*labels, *edge_case_labels])
    )


def test_features_are_independent_of_batch_boundaries():
    texts = pa.array([prose(seed) for seed in range(20)])
    assert np.array_equal(text_features(texts[11:]), text_features(texts)[11:])


def test_predicts_held_out_labels(spark):
    data_dir = shared_tables_dir("sf0.01")
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    fitted_model = fit_text_model(
        docs, labels.filter("doc_id % 2 = 0"), max_examples=150
    )
    scored_df = classify_quality(docs, fitted_model, F.col("source"), F.col("lang"))
    predictions = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.kept for row in predictions if row.quality]) >= 0.97
    assert np.mean([row.kept for row in predictions if not row.quality]) <= 0.1


def test_site_priors_decide_borderline_texts_and_shrink_for_sparse_sites(
    any_size, model
):
    # Synthetic sites: high- and low-quality hosts, plus one whose quality varies by path.
    sites = {f"good{n}.example/a": prose for n in range(3)}
    sites |= {f"bad{n}.example/a": junk for n in range(3)}
    sites |= {"mixed.example/news": prose, "mixed.example/ads": junk}
    pages = [
        (0, f"https://{site}/{n}", sites[site](n)) for site in sites for n in range(25)
    ]
    pages += [
        (0, "https://sparse.example/a/1", junk(1)),
        (7, "https://bad0.example/a/x", prose(1)),
    ]
    probes = [
        "WWW.good0.example/a",
        "bad0.example/a",
        "mixed.example/news",
        "mixed.example/ads",
    ]
    probes += ["good0.example/new", "sparse.example/a"]
    pages += [
        (n, f"https://{site}/x", BORDERLINE_TEXT) for n, site in enumerate(probes, 1)
    ]
    df = table(any_size, "doc_id bigint, url string, text string", pages).coalesce(2)
    scored_df = classify_quality(
        df, model, url_host(F.col("url")), url_section(F.col("url"))
    )
    rows = {row.doc_id: row for row in scored_df.collect()}
    assert rows[1].text_score == pytest.approx(0.5, abs=0.05)
    assert [rows[n].kept for n in (1, 2, 3, 4, 5, 7)] == [
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    assert rows[2].path_prior < 0.1 < 0.25 < rows[6].path_prior < 0.5


def test_scores_every_edge_case_row(spark, model):
    docs = documents(spark, EDGE_CASE_DOCS, clashing=True)
    scored = classify_quality(docs, model, F.col("source"), F.col("lang")).collect()
    assert rows_of((row.doc_id,) for row in scored) == rows_of(
        row[:1] for row in EDGE_CASE_DOCS
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if row.doc_id in (9001, 9002, 9003)} == {0}
    assert all(row.kept for row in scored if row.doc_id in (9004, 9008))


def test_empty_inputs_return_neutral_score_and_no_rows(spark):
    untrained = fit_text_model(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    site = F.col("source"), F.col("lang")
    assert classify_quality(documents(spark, []), untrained, *site).count() == 0
    assert (
        classify_quality(documents(spark, [doc(1, "a")]), untrained, *site)
        .first()
        .score
        == 0.5
    )
