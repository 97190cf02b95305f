import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from weightbook.llm import minmax_hash, queries, tables
from weightbook.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicates,
)


def brute_force_near_duplicates(
    texts: dict[int, str | None], min_percent: int
) -> list[tuple]:
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (i, a), (j, b) in combinations(shingle_sets.items(), 2):
        if (overlap := len(a & b)) and 100 * overlap >= min_percent * len(a | b):
            groups |= dict.fromkeys(groups[i] | groups[j], groups[i] | groups[j])
    return sorted(
        (i, len(shingle_sets[i]), min(members), i == min(members))
        for i, members in groups.items()
    )


def collect_near_duplicates(docs, rule) -> list[tuple]:
    return sorted(map(tuple, find_near_duplicates(docs, rule).drop("text").collect()))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    tokens, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def build_edge_case_corpus() -> list[str | None]:
    """Build copies above and below the similarity threshold, a transitive chain, and pages sharing boilerplate."""
    base = random_text("base", 150)
    chain = random_text("chain", 400).split()
    footer = random_text("footer", 100)
    texts = [apply_random_edits(base, seed, 1 + seed % 6) for seed in range(60)]
    texts += [" ".join(chain[start : start + 120]) for start in range(0, 200, 8)]
    texts += [f"{random_text(seed // 2, 25)} {footer} {seed}" for seed in range(40)]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "oNE\ttwo",
        "É",
        "é",
        "a b c d e",
        "a b c d",
    ] * 2
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [3, 256])
def test_groups_match_brute_force(spark, block):
    texts = build_edge_case_corpus()
    rule = SimilarityRule(min_percent=85, block_documents=block)
    assert collect_near_duplicates(
        make_numbered_documents(spark, texts), rule
    ) == brute_force_near_duplicates(dict(enumerate(texts)), 85)


def test_skewed_groups_match_brute_force_without_broadcast_joins(
    spark, without_broadcasts
):
    base = random_text("hot", 200)
    texts = (
        [base] * 40
        + [apply_random_edits(base, seed, 1) for seed in range(40)]
        + [random_text(1, 50)]
    )
    assert collect_near_duplicates(
        make_numbered_documents(spark, texts), SimilarityRule()
    ) == brute_force_near_duplicates(dict(enumerate(texts)), 80)


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        tables.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, result)) == brute_force_near_duplicates(texts, 85)


def test_similarity_threshold_is_inclusive():
    tokens = random_text("edge", 24).split()
    full_text, at_threshold, below_threshold = (
        " ".join(tokens[:n]) for n in (24, 21, 20)
    )
    assert list(minmax_hash.find_spanning_edges([full_text, at_threshold], 5, 85)) == [
        (1, 0)
    ]
    assert (
        list(minmax_hash.find_spanning_edges([full_text, below_threshold], 5, 85)) == []
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(3_000):
        tokens = [f"{seed}-{i}" for i in range(4)]
        shingle_sets = minmax_hash.shingle_hashes(
            pa.array([" ".join(tokens[:3]), " ".join(tokens[1:])]), 1
        )
        signature_a, signature_b = minmax_hash.compute_signatures(shingle_sets, 8)
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * 0.25 / 16


def test_edge_case_rows(spark):
    long_text = random_text("long", 60_000)
    short_text = random_text("short", 30)
    rows = [
        (5, long_text),
        (4, long_text + " end"),
        (7, short_text),
        (7, short_text),
        (None, short_text),
        (7, "other"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, [*rows, (None, None), (None, "alone")]), "kept"
    )
    result = find_near_duplicates(docs).collect()
    assert_passthrough_columns_preserved(result)
    assert sorted(
        ((row.doc_id, row.component_id, row.kept) for row in result), key=str
    ) == [
        (4, 4, True),
        (5, 4, False),
        *[(7, 7, True)] * 3,
        (None, 7, False),
        *[(None, None, True)] * 2,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "4",
        "7",
        "7",
        "None",
        "None",
    ]


def test_empty_table(spark):
    assert (
        collect_near_duplicates(make_numbered_documents(spark, []), SimilarityRule())
        == []
    )
