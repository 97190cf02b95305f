import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
    words,
)
from weightbook.llm import queries, tables
from weightbook.llm.quality import BUCKET_BITS, fit_log_ratios, score_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ZERO_WEIGHTS = np.zeros(1 << BUCKET_BITS)


def brute_force_metrics(text: str) -> tuple:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "a ", "é#\t", "😀\xa0|\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    scored = (
        score_quality(make_numbered_documents(spark, texts), ZERO_WEIGHTS)
        .orderBy("doc_id")
        .select(*METRIC_COLUMNS)
    )
    assert list(map(tuple, scored.collect())) == [
        brute_force_metrics(text) for text in texts
    ]


def test_score_is_the_mean_log_ratio(spark):
    ratios = fit_log_ratios(
        make_numbered_documents(spark, ["a b", "a !!"]),
        make_numbered_documents(spark, ["a b"]),
        smoothing=1,
    )
    neutral, positive, negative = np.log([2 / 2, 2 / 1.5, 1 / 1.5])
    rows = score_quality(
        make_numbered_documents(spark, ["a b", "a !!", "new"]), ratios
    ).collect()
    expected = [(neutral + 2 * positive) / 3, (neutral + 2 * negative) / 3, 0]
    assert [row.log_ratio for row in rows] == pytest.approx(expected)


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        tables.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 3 > 0
    ratios = fit_log_ratios(
        docs, docs.join(labels.filter(is_train & (F.col("quality") == 1)), "doc_id")
    )
    held_out_labels = labels.filter(~is_train | (F.col("quality") == 0))
    scored = score_quality(docs, ratios).join(held_out_labels, "doc_id")
    rows = scored.filter(~F.col("base_failed")).collect()
    assert {row.quality for row in rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.95


def test_query_computes_metrics_for_every_document(spark, sample_dir):
    docs = tables.read(spark, sample_dir, "documents").collect()
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    metrics_by_id = {
        row.doc_id: tuple(row[name] for name in METRIC_COLUMNS) for row in rows
    }
    assert metrics_by_id == {doc.doc_id: brute_force_metrics(doc.text) for doc in docs}
    assert not any(row.kept and row.base_failed for row in rows)


def test_edge_case_rows_and_inclusive_score_threshold(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, random_text(0, 20))] * 2,
        (None, random_text(1, 80_000)),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows), "kept", "n_words")
    result = score_quality(docs, ZERO_WEIGHTS, min_log_ratio=0).collect()
    assert_passthrough_columns_preserved(result)
    actual = [(row.n_words, row.kept) for row in result]
    assert actual == [(0, False), (0, False), (20, True), (20, True), (80_000, True)]


def test_empty_tables_produce_neutral_model(spark):
    empty_docs = make_numbered_documents(spark, [])
    assert not fit_log_ratios(
        make_numbered_documents(spark, ["a b", None]), empty_docs
    ).any()
    assert score_quality(empty_docs, ZERO_WEIGHTS).collect() == []
