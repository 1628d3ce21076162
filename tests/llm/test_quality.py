"""Test document statistics against a Python reference, and the boosted trees on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from starload.llm.boosting import BoostingConfig
from starload.llm.quality import COUNTS, fit_quality_model, score_quality
from starload.llm.queries import quality_verdicts, read_table
from starload.scratch import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_sample_counts_match_reference(spark, sample):
    verdicts_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample).collect()
    }
    for row in read_rows(sample, "documents"):
        verdict = verdicts_by_id[row["doc_id"]]
        assert verdict[1:7] == reference_quality_counts(row["text"])
        assert verdict.kept == (not verdict.base_failed and verdict.score >= 0.5)


def test_edge_case_counts_match_reference_and_only_rules_apply_without_labels(spark):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "a b",
        "a b ",
        "a b\r",
        "<b>#1</b> 5% & $2 | *",
        "a a a a",
        generate_text(rng, 9),
        generate_text(rng, 30),
    ]
    rows = make_edge_case_rows() + [
        (i, "\n".join(rng.choices(lines, k=i % 12))) for i in range(200)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    model = fit_quality_model(
        docs,
        create_local_df(
            spark, [(1, None), (None, 1), (-5, 0)], "doc_id bigint, quality int"
        ),
    )
    actual = (
        score_quality(docs, model)
        .select("text", *COUNTS, "base_failed", "kept")
        .collect()
    )
    assert len(actual) == len(rows)
    for text, *counts, kept in actual:
        assert tuple(counts) == reference_quality_counts(text) and kept == (
            not counts[-1]
        )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_model_is_accurate_on_held_out_labels(spark, sample):
    docs = read_table(spark, sample, "documents")
    labels_df = read_table(spark, sample, "labels")
    model = fit_quality_model(docs, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0")
    predictions = (
        score_quality(docs, model)
        .join(held_out_df, "doc_id")
        .select("score", "quality")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (score >= 0.5) == label
                    for score, quality in predictions
                    if quality == label
                ]
            )
            > 0.9
        )


def test_training_sample_is_bounded_with_duplicate_doc_ids(spark):
    class BoostingStub:
        def fit(self, features, labels, directions):
            return np.exp(features[:, 0]).round().tolist(), labels.tolist()

    docs = create_documents_df(
        spark, [(1, "word " * count) for count in range(3, 200)] + [(2, "two words")]
    )
    labels_df = create_local_df(
        spark, [(1, 1), (1, 1), (2, 0)], "doc_id bigint, quality int"
    )
    assert fit_quality_model(docs, labels_df, boosting=BoostingStub()) == (
        [3, 2],
        [1, 0],
    )


@pytest.fixture(scope="module")
def wavy():
    """Return features and labels whose true probability is non-monotonic in the first two features."""
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (3000, 3))
    margin = (
        3 * features[:, 0]
        + 2 * np.sin(9 * features[:, 0])
        - 3 * features[:, 1] * np.cos(3 * features[:, 2])
    )
    return features, (margin + rng.logistic(size=3000) > 0).astype(float)


@pytest.mark.parametrize(
    "directions, monotonic", [([1, -1, 0], True), ([0, 0, 0], False)]
)
def test_monotonic_constraints_hold_on_non_monotonic_data(wavy, directions, monotonic):
    model = BoostingConfig(n_trees=30).fit(*wavy, directions)
    for feature, sign in enumerate([1, -1]):
        grid = np.repeat(wavy[0][:50], 60, axis=0)
        grid[:, feature] = np.tile(np.linspace(-2, 2, 60), 50)
        deltas = np.diff(model.probability(grid).reshape(50, 60)) * sign
        assert (deltas.min() >= -1e-12) == monotonic and deltas.max() > 0


def test_vectorised_scoring_matches_tree_traversal(wavy):
    model = BoostingConfig(n_trees=10).fit(*wavy, [1, 0, 0])

    def get_leaf_value(node, row):
        while model.left[node] != node:
            node = model.left[node] + (row[model.feature[node]] > model.threshold[node])
        return model.value[node]

    margins = np.array(
        [
            model.bias + sum(get_leaf_value(root, row) for root in model.roots)
            for row in wavy[0][:100]
        ]
    )
    assert np.allclose(model.probability(wavy[0][:100]), 1 / (1 + np.exp(-margins)))
