from collections import Counter

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    add_conflicting_columns,
)
from weightbook.llm import queries
from weightbook.llm.mixing import (
    cycled_weights,
    explode_copies,
    named_weights,
    plan_copies,
)
from weightbook.sources.inputs import create_local_df, get_table_path


def make_documents_with_source(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 45, "é": 445, None: 500}
    docs = make_documents_with_source(
        spark, [(size, "w " * size, name) for name, size in sizes.items()]
    )
    planned = plan_copies(
        docs, cycled_weights((5, 2, 1)), budget=0.53, max_repeats=2
    ).collect()
    assert {row.source: row.target for row in planned} == {
        "B": 20,
        "a": 90,
        "é": 70,
        None: 350,
    }


def test_copies_equal_floor_of_rate_plus_seeded_draw(spark, without_broadcasts):
    docs = make_documents_with_source(
        spark, [(i, "two words", "big" if i % 4 else "small") for i in range(4_000)]
    )
    weights = named_weights({"big": 3, "small": 5})

    def collect_mix(df, seed):
        return sorted(explode_copies(plan_copies(df, weights, seed=seed)).collect())

    mixed = collect_mix(docs, seed=0)
    assert {(row.source, row.copies) for row in mixed} == {
        ("big", 1),
        ("small", 2),
        ("small", 3),
    }
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx({"big": 1_500, "small": 2_500}, rel=0.05)
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert (
        collect_mix(docs.repartition(3), seed=0) == mixed != collect_mix(docs, seed=1)
    )


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    docs = make_documents_with_source(
        spark, [(i, "w " * (1 + i % 31) ** 2, f"s{i % 10}") for i in range(300)]
    )

    def max_relative_error(**options):
        planned = plan_copies(
            docs, cycled_weights([1]), budget=0.5, **options
        ).collect()
        target_ratios = Counter()
        for row in planned:
            assert row.copies in (0, 1)
            target_ratios[row.source] += row.size * row.copies / row.target
        return max(abs(ratio - 1) for ratio in target_ratios.values())

    assert max_relative_error() < 0.03
    assert max_relative_error(attempts=1) > 0.2


def test_does_not_resample_when_within_tolerance(spark):
    docs = make_documents_with_source(
        spark, [(i, "two words", "only") for i in range(2_000)]
    )

    def collect_plan(**options):
        return sorted(
            plan_copies(docs, cycled_weights([1]), budget=1.5, **options).collect()
        )

    assert collect_plan(tolerance=0.05) == collect_plan(attempts=1)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).collect()
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(queries.MIX_TARGETS_SQL).fetchall()
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        assert row.taken == row.size * row.copies <= 2 * row.size
        assert abs(row.copies - row.target / row.source_size) < 1


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, "", "empty"),
        *[(3, "a b", None)] * 2,
        (4, "a", "unwanted"),
    ]
    docs = add_conflicting_columns(
        make_documents_with_source(spark, [*rows, (None, "w " * 200_000, "")]),
        "size",
        "target",
    )
    weights = named_weights({"unwanted": 0}, default=1)
    result = plan_copies(docs, weights, budget=9, max_repeats=2).collect()
    assert_passthrough_columns_preserved(result)
    assert sorted(
        (row.size, row.source_size, row.target, row.copies) for row in result
    ) == [
        *[(0, 0, 0, 0)] * 2,
        (1, 1, 0, 0),
        *[(2, 4, 8, 2)] * 2,
        (200_000, 200_000, 400_000, 2),
    ]


def test_empty_table(spark):
    assert (
        explode_copies(
            plan_copies(make_documents_with_source(spark, []), cycled_weights([1]))
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"a": -1})
