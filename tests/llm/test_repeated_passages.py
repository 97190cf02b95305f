import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from weightbook.llm import queries, tables
from weightbook.llm.interval_tree import find_maximal_repeats, iter_lcp_intervals
from weightbook.llm.repeated_passages import (
    find_repeat_groups,
    remove_repeated_passages,
)


def brute_force_remove_passages(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, tuple]:
    """Return the removed byte ranges and remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    starts = {
        doc_id: range(len(data) - min_bytes + 1) for doc_id, data in encoded.items()
    }
    counts = Counter(
        data[i : i + min_bytes]
        for doc_id, data in encoded.items()
        for i in starts[doc_id]
    )
    expected = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for start in starts[doc_id]:
            if counts[data[start : start + min_bytes]] > 1:
                mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        expected[doc_id] = [run.span() for run in re.finditer(b"x+", mask)], kept_bytes
    return expected


def collect_removal_results(docs, **options) -> dict[int, tuple]:
    rows = remove_repeated_passages(docs, **options).collect()
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept_bytes)) for row in rows
    }


def build_edge_case_corpus() -> list[str]:
    """Build texts with coincidental repeats, periodic patterns, and one passage in many contexts."""
    rng = random.Random(0)
    passage = random_text("passage", 6)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 90))) for _ in range(40)]
    texts += [
        f"{random_text(seed, 3)}{passage[seed % 7 :]}{random_text(-seed, 3)}"
        for seed in range(1, 80)
    ]
    return [*texts, "z" * 16, "y" * 17, "xyz" * 30, "w" * 500]


def test_lcp_intervals_are_yielded_in_postorder():
    assert list(iter_lcp_intervals([1, 3, 0, 2])) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 3, 5),
        (0, 0, 5),
    ]


def test_only_left_diverse_intervals_are_repeats():
    snippets = [b"xaBCDEF1", b"xaBCDEF2", b"yaBCDQ"]
    repeats = {
        snippets[members[low]][2 - left_extension :][:length]: sorted(members[low:high])
        for left_extension, members, intervals in find_maximal_repeats(
            snippets, [2, 2, 2], 3
        )
        for length, low, high in intervals
    }
    assert repeats == {b"xaBCDEF": [0, 1], b"aBCD": [0, 1, 2]}


@pytest.mark.parametrize("max_shard", [3, 10_000])
def test_removals_match_brute_force(spark, max_shard):
    texts = build_edge_case_corpus()
    actual = collect_removal_results(
        make_numbered_documents(spark, texts), min_bytes=16, max_shard=max_shard
    )
    assert actual == brute_force_remove_passages(dict(enumerate(texts)), 16)


def test_frequent_passage_matches_brute_force_without_broadcast_joins(
    spark, without_broadcasts
):
    texts = [f"{seed} {random_text('passage', 8)} {seed}" for seed in range(80)]
    assert collect_removal_results(
        make_numbered_documents(spark, texts), min_bytes=30
    ) == brute_force_remove_passages(dict(enumerate(texts)), 30)


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        tables.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for doc_id, (spans, kept_bytes) in sorted(
        brute_force_remove_passages(texts, 400).items()
    ):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    result = queries.deduplicated_passages(spark, sample_dir).collect()
    assert sorted(map(tuple, result)) == expected


def collect_repeat_groups(spark, texts, min_bytes) -> list[tuple[int, list]]:
    groups = defaultdict(list)
    for row in find_repeat_groups(
        make_numbered_documents(spark, texts), min_bytes=min_bytes
    ).collect():
        groups[row.group_id, row.length].append((row.doc_id, row.start))
    return sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    )


def test_long_and_nested_repeats_each_form_one_group(spark):
    passage = random_text("passage", 200)
    size = len(random_text("passage", 200))
    texts = [
        f"0head {passage} tail0",
        f"11head {passage} tail1",
        f"222{passage}3{passage}",
        None,
    ]
    assert collect_repeat_groups(spark, texts, 50) == [
        (size, [(0, 6), (1, 7), (2, 3), (2, size + 4)]),
        (size + 10, [(0, 1), (1, 2)]),
    ]


def test_groups_are_maximal_list_all_occurrences_and_cover_all_repeats(spark):
    texts = [text.encode() for text in build_edge_case_corpus()[20:-1]]
    masks = [bytearray(len(text)) for text in texts]
    for length, positions in collect_repeat_groups(spark, map(bytes.decode, texts), 16):
        (content,) = {texts[i][start : start + length] for i, start in positions}
        starts = (
            (i, start) for i, text in enumerate(texts) for start in range(len(text))
        )
        assert positions == [
            (i, start) for i, start in starts if texts[i].startswith(content, start)
        ]
        for offset in (-1, length):
            assert (
                len(
                    {
                        texts[i][pos + offset : pos + offset + 1] or i
                        for i, pos in positions
                    }
                )
                > 1
            )
        for i, start in positions:
            masks[i][start : start + length] = b"x" * length
    spans = [[run.span() for run in re.finditer(b"x+", mask)] for mask in masks]
    expected = brute_force_remove_passages(
        dict(enumerate(map(bytes.decode, texts))), 16
    )
    assert spans == [doc_spans for doc_spans, _ in expected.values()]


def brute_force_maximal_repeats(
    texts: list[str], min_bytes: int
) -> list[tuple[int, list]]:
    encoded = [text.encode() for text in texts]
    occurrences = defaultdict(list)
    for i, data in enumerate(encoded):
        for start in range(len(data)):
            for end in range(start + min_bytes, len(data) + 1):
                occurrences[data[start:end]].append((i, start))

    def is_diverse(positions: list, offset: int) -> bool:
        return (
            len(
                {
                    encoded[i][pos + offset : pos + offset + 1] or i
                    for i, pos in positions
                }
            )
            > 1
        )

    candidates = (
        (len(content), positions) for content, positions in occurrences.items()
    )
    return sorted(
        (length, positions)
        for length, positions in candidates
        if is_diverse(positions, -1) and is_diverse(positions, length)
    )


def test_finds_repeat_fully_covered_by_shorter_repeats(spark):
    passage = random_text("shared", 30)
    sections = [
        f"<{passage[start : start + 60]}>" for start in range(0, len(passage), 20)
    ]
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        *sections,
        *build_edge_case_corpus()[20:-1],
        "w" * 40,
    ]
    groups = collect_repeat_groups(spark, texts, 16)
    assert (len(passage), [(0, 1), (1, 1)]) in groups
    assert groups == brute_force_maximal_repeats(texts, 16)


def test_edge_case_rows(spark):
    long_text = random_text("long", 100_000)
    passage = random_text("passage", 90)
    unique_text = random_text("lone", 90)
    rows = [
        (1, None),
        (2, ""),
        (3, unique_text),
        (3, unique_text),
        (4, f"{long_text}é{passage}"),
        (5, long_text),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, [*rows, (None, f"x©{passage}")]), "spans"
    )
    result = sorted(
        remove_repeated_passages(docs).collect(), key=lambda row: str(row.doc_id)
    )
    assert_passthrough_columns_preserved(result)
    assert [(bytes(row.kept_bytes), row.kept_text) for row in result] == [
        *[(b"", "")] * 2,
        *[(unique_text.encode(), unique_text)] * 2,
        (b"\xc3", ""),
        (b"", ""),
        (b"x\xc2", "x"),
    ]


def test_empty_table(spark):
    assert collect_removal_results(make_numbered_documents(spark, [])) == {}
    assert find_repeat_groups(make_numbered_documents(spark, [])).collect() == []
