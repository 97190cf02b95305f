from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    make_numbered_documents,
    random_text,
    add_conflicting_columns,
)
from weightbook.llm.frames import store
from weightbook.sources.inputs import create_local_df, get_table_path

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text("item", 30)


def write_corpus(spark, tmp_path, docs) -> str:
    data_dir = str(tmp_path)
    docs.write.parquet(get_table_path(data_dir, "documents"))
    make_numbered_documents(spark, [BENCHMARK_ITEM]).toDF(
        "item_id", "text"
    ).write.parquet(get_table_path(data_dir, "benchmark"))
    return data_dir


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = random_text("footer", 12)
    base = random_text("base", 200)
    texts = {
        1: f"{random_text(1, 90)}\n{footer}",
        2: f"{random_text(2, 90)}\n{footer}",
        3: base,
        4: base,
        5: f"{base} extra",
        6: f"{random_text(6, 90)} {BENCHMARK_ITEM}",
        7: "12 34",
        8: None,
        9: "",
        10: random_text(10, 40_000),
    }
    rows = [(i, text, "xx", "web", len(text or "")) for i, text in texts.items()]
    rows += [rows[0], (11, random_text(11, 90, "αβγδ"), None, "web", 0)]
    rows += [(None, random_text(12, 90), None, None, None)]
    docs = add_conflicting_columns(
        create_local_df(spark, rows, CORPUS_SCHEMA), "score", "row", "kept", "size"
    )
    data_dir = write_corpus(spark, tmp_path, docs)

    dropped_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, store(stage(spark, docs, data_dir))
        id_counts = [
            Counter(row.doc_id for row in df.collect()) for df in (stage_input, docs)
        ]
        dropped_ids[name] = sorted((id_counts[0] - id_counts[1]).elements())
        assert docs.dtypes == input_dtypes and not id_counts[1] - id_counts[0]
    assert dropped_ids == {
        "language_id": [7, 8, 9, 11],
        "line_dedup": [4],
        "near_dedup": [1, 5],
        "decontamination": [6],
    }
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert (rows_by_id[1].text, rows_by_id[2].text) == (texts[1], random_text(2, 90))
    assert (rows_by_id[2].n_chars, rows_by_id[None].lang) == (
        len(random_text(2, 90)),
        "xx",
    )

    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert_passthrough_columns_preserved(mixed)
    assert {(row.score, row.row, row.kept, row.size) for row in mixed} == {
        ("mine",) * 4
    }
    assert {row.doc_id for row in mixed} == set(rows_by_id)
    assert sorted(row.copy for row in mixed if row.source is None) == [1, 2]


def test_line_dedup_removes_short_boilerplate(spark, tmp_path):
    texts = ["Home\nfirst", "Home\nsecond", "Home"]
    rows = [(i, text, "xx", "web", len(text)) for i, text in enumerate(texts)]
    docs = create_local_df(spark, rows, CORPUS_SCHEMA)
    result = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, result)) == [rows[0], (1, "second", "xx", "web", 6)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    empty_docs = create_local_df(spark, [], CORPUS_SCHEMA)
    data_dir = write_corpus(spark, tmp_path, empty_docs)
    target = str(tmp_path / "mix")
    corpus_pipeline.main(["--data", data_dir, "--target", target])
    result = spark.read.parquet(target)
    assert result.columns == [*empty_docs.columns, "copy"] and result.isEmpty()


def test_rerun_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {"second"}

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            suffix = (
                F.raise_error("stopped").cast("string")
                if name in failing_stages
                else F.lit(name)
            )
            return docs.withColumn("text", F.concat_ws(" ", "text", suffix))

        return name, stage

    def run_pipeline(data_dir):
        return [
            row.text
            for row in corpus_pipeline.run_with_checkpoints(
                spark, data_dir, checkpoint_dir
            ).collect()
        ]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_append_stage("first"), make_append_stage("second")],
    )
    dir_a, dir_b = (
        write_corpus(spark, tmp_path / name, make_numbered_documents(spark, [name]))
        for name in "ab"
    )
    checkpoint_dir = str(tmp_path / "work")
    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(dir_a)
    failing_stages.clear()
    assert run_pipeline(dir_a) == run_pipeline(dir_a) == ["a first second"]
    assert started_stages == ["first", "second", "second"]
    assert run_pipeline(dir_b) == ["b first second"]


def test_fails_fast_when_target_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--data", str(tmp_path / "missing"), "--target", str(tmp_path)]
        )
    assert "exists already" in capsys.readouterr().err
