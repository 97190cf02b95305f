import os
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from weightbook.llm import frames, queries, tables
from weightbook.llm.repeated_lines import remove_repeated_lines
from weightbook.llm.suffix_array import build_suffix_array
from weightbook.sources.inputs import create_local_df


def brute_force_remove_lines(texts: dict[int, str], min_chars: int) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[index].strip() for index in nonblank_indices[start:stop]
                )
                if run in seen and sum(map(len, run)) >= min_chars:
                    removed.update(nonblank_indices[start:stop])
                seen.add(run)
        cleaned[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return cleaned


def collect_cleaned_texts(docs, **options) -> dict:
    return dict(
        remove_repeated_lines(docs, **options).select("doc_id", "text").collect()
    )


def random_texts(count: int, max_lines: int) -> list[str]:
    rng = random.Random(count)
    lines = ["a", "b", " b\r", "cc", "dddd", "a long line", ""]
    line_counts = (rng.randint(0, max_lines) for _ in range(count))
    return [
        "\n".join(rng.choices([*lines, f"own{i}"], k=n))
        for i, n in enumerate(line_counts)
    ]


def test_suffix_array_matches_sorted_suffixes(spark):
    rng = random.Random(0)
    shared = rng.choices([0, 1000], k=70)
    sequences = [
        shared + [0],
        shared + [1000, 2000],
        shared[20:],
        shared[20:],
        [2000] * 40,
    ]
    suffixes, rows = {}, []
    for seq_id, sequence in enumerate(sequences):
        for offset, symbol in enumerate(sequence):
            suffixes[100 * seq_id + offset] = tuple(sequence[offset:])
            rows.append((100 * seq_id + offset, 100 * seq_id + len(sequence), symbol))
    symbols_df = create_local_df(spark, rows, "position long, end long, symbol long")
    index = build_suffix_array(symbols_df, has_hot_symbol=False)

    ranked = sorted(
        {(rank, suffixes[position]) for position, rank in index.suffixes.collect()}
    )
    assert [suffix for _, suffix in ranked] == sorted(set(suffixes.values()))
    lcp = [
        len(os.path.commonprefix([a[1], b[1]]))
        for a, b in zip([(0, ()), *ranked], ranked)
    ]
    assert [row.lcp for row in index.entries.orderBy("rank").collect()] == lcp


def test_removals_match_brute_force(spark):
    texts = random_texts(60, 14)
    texts += texts[:5]
    assert collect_cleaned_texts(
        make_numbered_documents(spark, texts), min_chars=6
    ) == brute_force_remove_lines(dict(enumerate(texts)), 6)


def test_deduplicates_short_headers_and_footers(spark):
    texts = ["Home\nfirst\nTop\n-", "Home\nsecond\n\nTop\n-", "third\n-\nthird"]
    assert collect_cleaned_texts(make_numbered_documents(spark, texts)) == {
        0: texts[0],
        1: "second\n",
        2: "third",
    }


def test_frequent_lines_match_brute_force_without_broadcast_joins(
    spark, without_broadcasts
):
    texts = random_texts(80, 3)
    assert collect_cleaned_texts(
        make_numbered_documents(spark, texts), min_chars=3
    ) == brute_force_remove_lines(dict(enumerate(texts)), 3)


def test_query_matches_brute_force_and_uses_no_python_udfs(
    spark, sample_dir, monkeypatch
):
    intermediate_dfs = []
    materialize = frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: intermediate_dfs.append(df) or materialize(df)
    )
    result = queries.deduplicated_lines(spark, sample_dir)
    texts = dict(
        tables.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert dict(result.select("doc_id", "text").collect()) == brute_force_remove_lines(
        texts, 1
    )
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString()
        for df in (*intermediate_dfs, result)
    )
    assert not any(node in plans for node in ("EvalPython", "InArrow", "InPandas"))


def test_edge_case_rows(spark):
    long_line = random_text("line", 10)
    other_line = random_text("other", 10)
    unique_lines = "\n".join(f"line {number}" for number in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, f"Hi\n{long_line}"),
        (3, f"Hi\n{long_line}"),
        (4, f"{unique_lines}\n{long_line}"),
    ]
    rows += [(None, f"Hi\n\n{long_line}\nBye"), (5, f"{other_line}\nHi\n{other_line}")]
    result = remove_repeated_lines(
        add_conflicting_columns(make_documents(spark, rows), "longest_run")
    )
    result = result.orderBy(F.asc_nulls_last("doc_id")).collect()
    assert_passthrough_columns_preserved(result)
    assert [(row.text, row.removed_lines, row.longest_run) for row in result] == [
        (None, [], 0),
        ("", [], 0),
        *[(f"Hi\n{long_line}", [], 0)] * 2,
        (unique_lines, [50_000], 1),
        (other_line, [1, 2], 1),
        ("\nBye", [0, 2], 2),
    ]


def test_empty_table(spark):
    assert collect_cleaned_texts(make_numbered_documents(spark, [])) == {}


def test_rejects_zero_min_chars(spark):
    with pytest.raises(ValueError):
        remove_repeated_lines(make_numbered_documents(spark, []), min_chars=0)
