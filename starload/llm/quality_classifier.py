"""Classify document quality using text features and site-level priors.

A logistic regression on surface features provides the evidence for each document. The fraction of
good documents is then estimated for the corpus, each host and each path on a host, with each level
acting as the beta prior for the next. Prior strength is estimated from between-site variance, so
sites with few documents shrink toward their parent, and homogeneous sites have no effect.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import map_texts
from starload.llm.rows import as_text, doc_id
from starload.llm.words import byte_mask, shingle_hashes, text_bytes, word_hashes
from starload.operators.joins import lookup
from starload.operators.logistic import fit_logistic
from starload.runtime import materialize

_SITE = ["host", "path"]

# Character classes whose relative frequencies are used as features.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=_~^@/\\{}[]",
)

# Each feature has knots at these quantiles, so both low and high values can be penalized.
_KNOT_RANKS = (0.02, 0.08, 0.2, 0.5, 0.8, 0.92, 0.98)

# Bounds on prior strength, expressed as a pseudo-count of documents.
_LEAST_STRENGTH, _GREATEST_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class TextModel:
    """A logistic model, piecewise linear in each feature and flat outside the training range."""

    knots: np.ndarray
    weights: np.ndarray
    good_share: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds that each text is good, assuming a base rate of `good_share`."""
        return _ramp_basis(features, self.knots) @ self.weights


def fit_text_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    penalty: float = 0.1,
) -> TextModel:
    """Fit a text quality model on `labels`, which map `doc_id` to a `quality` of 0 or 1.

    Trains on at most `max_examples` labelled documents, sampled by a hash of the id; only their
    features are collected. `penalty` is the regularization strength. Labels with a null or no
    matching document are ignored, and multiple labels for an id are averaged. With no training
    examples, the model predicts 0.5 for every text.
    """
    sampled_labels = materialize(
        labels.select(doc_id(), F.col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(docs.select(doc_id()), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select(doc_id(), as_text("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        map_texts(
            labelled,
            _extract_features,
            "doc_id bigint, quality double, features array<double>",
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        features = text_features(pa.array(["", ""]))
        return _fit(features, np.array([0.0, 1.0]), penalty)
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return _fit(
        features.reshape(len(examples), -1), examples["quality"].to_numpy(), penalty
    )


def _fit(features: np.ndarray, labels: np.ndarray, penalty: float) -> TextModel:
    knots = np.quantile(features, [0, *_KNOT_RANKS, 1], axis=0).T
    weights = fit_logistic(_ramp_basis(features, knots), labels, penalty=penalty)
    return TextModel(knots, weights, (labels.sum() + 1) / (len(labels) + 2))


def _ramp_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept plus a 0-to-1 ramp per feature and knot interval."""
    widths = np.diff(knots)
    scaled = (features[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return np.hstack(
        [np.ones((len(features), 1)), scaled.clip(0, 1).reshape(len(features), -1)]
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute word count, word and line length, lexical diversity and character ratios per text."""
    texts = texts.fill_null("")
    words, n_words = word_hashes(texts)
    content, offsets = text_bytes(texts)
    n_bytes = np.diff(offsets)
    n_newlines = pc.count_substring(texts, "\n").to_numpy()

    def char_ratio(characters: str) -> np.ndarray:
        is_member = np.append(byte_mask(characters)[content], False)
        counts = np.add.reduceat(is_member, offsets[:-1], dtype=np.int32)
        return counts / np.where(n_bytes > 0, n_bytes, np.inf)

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(pc.utf8_length(texts).to_numpy() / np.maximum(n_words, 1)),
            np.log1p(n_words / (n_newlines + 1)),
            _distinct_ratio(words, n_words),
            _distinct_ratio(*shingle_hashes(words, n_words, 3)),
            *map(char_ratio, _CHARACTER_KINDS),
        ]
    )


def _distinct_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    keys = np.sort((doc_indices << 32) | (hashes >> np.uint64(32)).astype(np.int64))
    n_duplicates = np.bincount(
        doc_indices[1:][keys[1:] == keys[:-1]], minlength=len(counts)
    )
    return 1 - n_duplicates / np.maximum(counts, 1)


def _extract_features(docs: pa.RecordBatch) -> pa.RecordBatch:
    features = pa.array(list(text_features(docs["text"])), pa.list_(pa.float64()))
    return docs.drop_columns("text").append_column("features", features)


def _score(model: TextModel, docs: pa.RecordBatch) -> pa.RecordBatch:
    features = text_features(docs["text"])
    log_odds = pa.array(model.log_odds(features), mask=features[:, 0] == 0)
    return docs.drop_columns("text").append_column("log_odds", log_odds)


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without `www.`, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory in a URL's path, or an empty string if it has none."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Score every document with `doc_id` and `text`, given expressions for its `host` and `path`.

    For web pages, use `url_host` and `url_section`. Returns one row per input row:

    - `doc_id`, `host` and `path`;
    - `text_score`, the probability that the document is good based on its text alone;
    - `host_prior` and `path_prior`, the posterior fraction of good documents on its host and path,
      computed leave-one-out to avoid double counting the document's own evidence;
    - `score`, the probability given both text and path, and `kept`, true if `score >= min_score`.

    Text that is null or has no words scores 0. A null host or path is treated as its own site.
    Duplicate rows and rows with a null id are all counted. Other columns are ignored.
    """
    site_docs = docs.select(
        doc_id(), host.cast("string"), path.cast("string"), as_text("text")
    )
    scored = materialize(
        map_texts(
            site_docs.toDF("doc_id", *_SITE, "text"),
            partial(_score, model),
            "doc_id bigint, host string, path string, log_odds double",
        ).withColumn("text_score", F.coalesce(_sigmoid(F.col("log_odds")), F.lit(0.0)))
    )
    text_score = F.col("text_score")
    path_stats = materialize(
        scored.groupBy(*_SITE).agg(
            F.count(text_score).alias("path_docs"), F.sum(text_score).alias("path_good")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
        )
    )
    total_docs, total_good = host_stats.agg(
        F.sum("host_docs"), F.sum("host_good")
    ).first()
    corpus_prior = F.lit(((total_good or 0) + 1) / ((total_docs or 0) + 2))

    host_counts = _Counts(F.col("host_good"), F.col("host_docs"))
    path_counts = _Counts(F.col("path_good"), F.col("path_docs"))
    site_stats = materialize(lookup(path_stats, host_stats, ["host"], null_safe=True))
    host_strength = _prior_strength(host_stats, host_counts, corpus_prior)
    path_strength = _prior_strength(
        site_stats, path_counts, host_counts.shrunk_to(corpus_prior, host_strength)
    )

    # Estimate a path's prior from its host's other paths to avoid double counting its documents.
    doc_counts = _Counts(text_score, F.lit(1))
    sibling_prior = host_counts.without(path_counts).shrunk_to(
        corpus_prior, host_strength
    )
    effective_strength = 1 / (
        1 / F.lit(path_strength)
        + 1 / (host_counts.without(path_counts).docs + host_strength)
    )
    path_prior = path_counts.without(doc_counts).shrunk_to(
        sibling_prior, effective_strength
    )
    evidence = F.col("log_odds") - math.log(model.good_share / (1 - model.good_share))
    score = F.coalesce(
        _sigmoid(evidence + F.log(path_prior) - F.log1p(-path_prior)), text_score
    )
    return lookup(scored, site_stats, _SITE, null_safe=True).select(
        "doc_id",
        *_SITE,
        text_score,
        host_counts.without(doc_counts)
        .shrunk_to(corpus_prior, host_strength)
        .alias("host_prior"),
        path_prior.alias("path_prior"),
        score.alias("score"),
        (score >= min_score).alias("kept"),
    )


@dataclass(frozen=True)
class _Counts:
    """A site's expected number of good documents and its total document count."""

    good: Column
    docs: Column

    def without(self, other: "_Counts") -> "_Counts":
        return _Counts(self.good - other.good, self.docs - other.docs)

    def shrunk_to(self, prior: Column, strength: Column | float) -> Column:
        return (self.good + strength * prior) / (self.docs + strength)


def _prior_strength(site_stats: DataFrame, counts: _Counts, prior: Column) -> float:
    """Estimate the pseudo-count of `prior` using the beta-binomial method of moments.

    Variance in excess of sampling noise is attributed to true differences between sites.
    """
    bernoulli_variance = prior * (1 - prior)
    excess_variance = (
        F.pow(counts.good - counts.docs * prior, 2) / counts.docs - bernoulli_variance
    )
    estimate = F.try_divide(
        F.sum(excess_variance), F.sum((counts.docs - 1) * bernoulli_variance)
    )
    correlation = site_stats.filter(counts.docs > 1).agg(estimate).first()[0] or 0
    return max(1 / max(correlation, 1 / _GREATEST_STRENGTH) - 1, _LEAST_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
