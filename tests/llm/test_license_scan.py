from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from weightbook.llm import queries, tables
from weightbook.llm.license_scan import find_licenses
from weightbook.llm.license_templates import Template, standard_templates
from weightbook.llm.patience import align, longest_increasing_subsequence

WORDS = st.lists(st.integers(0, 9), max_size=25)


def detect_licenses(spark, texts) -> list[list[str]]:
    rows = (
        find_licenses(make_numbered_documents(spark, texts)).orderBy("doc_id").collect()
    )
    return [[notice.license for notice in row.notices] for row in rows]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        seq
        for n in range(9)
        for seq in combinations(values, n)
        if list(seq) == sorted(seq)
    ]
    assert tuple(actual) in increasing and len(actual) == len(increasing[-1])


@given(WORDS, WORDS)
def test_alignments_are_common_subsequences(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_aligns_repeated_words_between_unique_anchors():
    pairs = align("A x the y B x the y C".split(), "A p the q B p the q C".split())
    assert pairs == [(0, 0), (2, 2), (4, 4), (6, 6), (8, 8)]


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    texts = [
        f"{random_text(0, 30)}\n{template.text}\n{random_text(1, 30)}"
        for template in templates
    ]
    assert detect_licenses(spark, texts) == [
        [template.license] for template in templates
    ]


def test_detects_edited_notices_and_ignores_incidental_mentions(spark):
    mit = standard_templates()[0].text
    edited = (
        mit.upper()
        .replace(", ", ",\n * ")
        .replace("ANY PERSON", "ANYBODY AT ALL WHO IS")
    )
    cases = {
        edited: ["MIT"],
        "Distributed under the terms of the MIT license.": ["MIT"],
        "All rights reserved. " * 3: ["All-Rights-Reserved"] * 3,
        " ".join(reversed(mit.split())): [],
        "Er kam mit der License. The Apache is a helicopter; seats are reserved.": [],
        "Licensed under the GNU General Public License, version 9.": [],
    }
    assert detect_licenses(spark, cases) == list(cases.values())


def test_only_distinguishing_keywords_are_required(spark):
    # The respelled and shortened notices are synthetic test data.
    mit, isc = (template.text for template in standard_templates()[:2])
    spellings = ("sub license", "sub-license", "sublicence")
    cases = {mit.replace("sublicense", spelling): ["MIT"] for spelling in spellings} | {
        isc.replace("fee", "charge"): ["ISC"],
        "Released under the MIT licence.": ["MIT"],
        "Released under the Example License.": [],
    }
    assert detect_licenses(spark, cases) == list(cases.values())


def test_detects_notice_with_at_most_a_quarter_of_words_changed(spark):
    words = random_text("template", 12).split()
    edits = [*combinations(range(12), 3), *combinations(range(12), 4)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(words))
        for positions in edits
    ]
    template = Template("X", "permissive", "", " ".join(words))
    rows = (
        find_licenses(make_numbered_documents(spark, texts), [template])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in rows] == [
        "X" if len(positions) == 3 else None for positions in edits
    ]


def test_query_detects_exactly_the_expected_licenses(spark, sample_dir):
    license_by_phrase = {
        "gnu general": "GPL-3.0",
        "rights reserved": "All-Rights-Reserved",
        "cc by-nc": "CC-BY-NC-4.0",
        "mit license": "MIT",
        "apache license": "Apache-2.0",
    }
    expected = {
        row.doc_id: {
            name
            for phrase, name in license_by_phrase.items()
            if phrase in row.text.lower()
        }
        for row in tables.read(spark, sample_dir, "documents").collect()
    }
    result = queries.license_notices(spark, sample_dir).collect()
    assert {
        row.doc_id: {notice.license for notice in row.notices} for row in result
    } == expected
    assert any(expected.values())


def test_edge_case_rows(spark):
    two_notices = "É😀 SPDX-License-Identifier: MIT. All rights reserved."
    tied_notices = "Released under the ISC License. Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, two_notices),
        (3, two_notices),
        (None, f"{random_text(0, 80_000)} {tied_notices}"),
    ]
    result = find_licenses(
        add_conflicting_columns(make_documents(spark, rows), "license")
    ).collect()
    assert_passthrough_columns_preserved(result)
    assert [row.license for row in result] == [
        None,
        None,
        *["All-Rights-Reserved"] * 2,
        "ISC",
    ]
    spans = [two_notices[notice.start : notice.end] for notice in result[2].notices]
    assert spans == ["SPDX-License-Identifier: MIT", "All rights reserved"]


def test_empty_table(spark):
    assert detect_licenses(spark, []) == []


def test_rejects_keywords_missing_from_template(spark):
    with pytest.raises(ValueError, match="key words"):
        find_licenses(
            make_numbered_documents(spark, []),
            [Template("X", "permissive", "absent", "some text")],
        )
