import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from weightbook.llm import queries, tables
from weightbook.llm.decontamination import (
    decontaminate,
    find_benchmark_matches,
    flag_contamination,
)
from weightbook.llm.tiling import greedy_string_tiling
from weightbook.llm.tokens import mix64


def naive_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p, t):
        n = 0
        while (
            p + n < len(pattern) and t + n < len(text) and pattern[p + n] == text[t + n]
        ):
            n += 1
        return n

    while True:
        matches = (
            (match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        )
        n, p, t = max(matches, key=lambda match: match[0], default=(0, 0, 0))
        if n < min_match:
            return tiles
        tiles.append((n, p, t))
        pattern[p : p + n], text[t : t + n] = ["used in pattern"] * n, [
            "used in text"
        ] * n


def make_benchmark(spark, texts):
    return make_numbered_documents(spark, texts).toDF("item_id", "text")


@given(*[st.lists(st.integers(1, 3), max_size=45)] * 2, st.integers(1, 5))
@settings(deadline=None, max_examples=300)
def test_greedy_tiling_matches_naive_implementation(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_string_tiling(*hashed, min_match) == naive_tiles(
        pattern, text, min_match
    )


def test_flags_reordered_and_reformatted_passages(spark):
    item = random_text("item", 40).split()
    chunks = [" ".join(item[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        f"{random_text(0, 50)} {' '.join(item)} {random_text(1, 50)}",
        " filler ".join(reversed(chunks)),
        "!! ".join(item).upper(),
        " filler ".join(chunks[:4]),
        " filler ".join(chunks[:3] * 5),
        " ".join(reversed(item)),
    ]
    flagged_df = flag_contamination(
        make_numbered_documents(spark, texts), make_benchmark(spark, [" ".join(item)])
    )
    rows = (
        flagged_df.orderBy("doc_id")
        .select("contaminated", "coverage", "item_id")
        .collect()
    )
    assert (
        list(map(tuple, rows))
        == [(True, 1, 0)] * 3 + [(True, 0.5, 0)] + [(False, 0, None)] * 2
    )


def test_matches_equal_brute_force_with_shared_template(spark, without_broadcasts):
    template = random_text("template", 10)
    rng = random.Random(1)
    items = [f"{template} {random_text(index, 4 + index)}" for index in range(24)]
    texts = [f"{template} {random_text(f'clean{seed}', 9)}" for seed in range(10)]
    for _ in range(20):
        tokens = rng.choice(items).split()
        split_index = rng.randrange(len(tokens))
        n_dropped = rng.randrange(15)
        texts.append(
            " ".join(
                tokens[split_index + n_dropped :] + ["filler"] + tokens[:split_index]
            )
        )
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(str.split, items)):
            n_covered = sum(n for n, _, _ in naive_tiles(item, text.split(), 4))
            if n_covered >= max(len(item) / 2, 8):
                expected.add((doc_id, item_id, n_covered / len(item)))
    matches_df = find_benchmark_matches(
        make_numbered_documents(spark, texts), make_benchmark(spark, items)
    )
    assert sorted(map(tuple, matches_df.drop("tiles").collect())) == sorted(expected)


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table_name):
        rows = tables.read(spark, sample_dir, table_name).collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        i: any(item in text for item in items)
        for i, text in read_normalized_texts("documents").items()
    }
    result_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(result_df.collect()) == expected


def test_handles_edge_case_rows(spark):
    item = random_text("item", 20)
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, f"{random_text(0, 80_000)} {item}"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, [*rows, (3, "too short")]), "coverage", "item_id"
    )
    items = [(9, item), (8, item), (8, item), (None, item), (1, None), (2, "too short")]
    items = make_documents(spark, items).toDF("item_id", "text")
    result = flag_contamination(docs, items).collect()
    assert_passthrough_columns_preserved(result)
    assert sorted(
        ((row.doc_id, row.n_items, row.item_id) for row in result), key=str
    ) == [
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
        (3, 3, 8),
        (3, 3, 8),
        (None, 3, 8),
    ]
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns and clean_df.count() == 3


def test_handles_empty_tables(spark):
    texts = [random_text(0, 20)]
    assert (
        decontaminate(
            make_numbered_documents(spark, texts), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            make_numbered_documents(spark, []), make_benchmark(spark, texts)
        ).collect()
        == []
    )
