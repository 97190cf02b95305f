import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from weightbook.llm import queries, tables
from weightbook.llm.language import (
    NUM_PROBES,
    LanguageFilters,
    fit_language_filters,
    identify_language,
)
from weightbook.sources.inputs import create_local_df

# Ten synthetic languages, so the language bitmask needs more than one byte.
ALPHABETS = dict(
    zip("0123456789", "abc cde efg ghi ijk klm mno αβγ абв 日本語".split())
)


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (i, random_text(i, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(8)
    ]
    rows += [(None, None, "0"), (1, "", "0"), (2, random_text(0, 200, "xyz"), None)]
    return fit_language_filters(
        create_local_df(spark, rows, "doc_id long, text string, lang string")
    )


def test_identifies_unseen_texts_in_ten_languages(spark, filters):
    texts = [
        random_text("unseen", 30, alphabet).upper()
        for alphabet in (*ALPHABETS.values(), "xyz")
    ]
    *known_rows, unknown_row = (
        identify_language(make_numbered_documents(spark, texts), filters)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in known_rows] == list(ALPHABETS)
    assert all(row.recognized and row.score > 0.9 for row in known_rows)
    assert not unknown_row.recognized and unknown_row.score < 0.05


def test_corrects_for_false_positives_in_saturated_bloom_filter(filters):
    random_bits = (
        np.random.default_rng(0).random((1, filters.cells.shape[1])) < 0.8
    ).astype(np.uint8)
    text = pa.array([random_text(0, 3_000)])

    def compute_hit_rate(false_positive_rate):
        saturated_filters = LanguageFilters(
            ["x"], random_bits, np.array([false_positive_rate]), filters.letters
        )
        return saturated_filters.shares(text)[0].item()

    assert compute_hit_rate(0) == pytest.approx(0.8**NUM_PROBES, abs=0.03)
    assert compute_hit_rate(0.8**NUM_PROBES) < 0.05


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(
        tables.read(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )


def test_handles_edge_case_rows(spark, filters):
    mostly_greek = f"{random_text(0, 20_000, 'abc')} {random_text(0, 60_000, 'αβγ')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ — 😀"),
        (4, "q"),
        (4, "q"),
        (None, mostly_greek),
    ]
    result = identify_language(
        add_conflicting_columns(make_documents(spark, rows), "score"), filters
    ).collect()
    assert_passthrough_columns_preserved(result)
    assert [row.lang_pred for row in result] == ["und", "und", "und", "0", "0", "7"]
    assert [(row.score, row.recognized) for row in result[:5]] == [(0, False)] * 5


def test_fit_on_empty_table_yields_no_languages(spark):
    empty_filters = fit_language_filters(
        make_numbered_documents(spark, []).withColumn("lang", F.lit("en"))
    )
    assert (
        identify_language(make_numbered_documents(spark, []), empty_filters).collect()
        == []
    )
    rows = identify_language(
        make_numbered_documents(spark, ["word", "1"]), empty_filters
    ).collect()
    assert [(row.lang_pred, row.recognized) for row in rows] == [
        ("und", True),
        ("und", False),
    ]
