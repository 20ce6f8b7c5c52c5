from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from leadtime.llm import credentials, licenses, queries
from leadtime.llm.documents import staged
from leadtime.llm.vocabularies import load_vocabulary, get_vocabulary_path
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(1, 30)
    texts = (
        dict(enumerate(EDGE_CASE_TEXTS))
        | {seed: generate_text(seed, 200) for seed in range(20, 24)}
        | {24: generate_text(24, 20_000)}
    )
    # The password is a dummy test value.
    texts |= {
        30: texts[20],
        31: replace_random_words(texts[21], 1, 2),
        32: f"{generate_text(32, 99)} {benchmark_text}",
    }
    texts[33] = f"{generate_text(33, 99)} password: not-a-real-one"
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in texts.items()]
    docs = input_df = documents(
        spark,
        [*rows, rows[12], (None, generate_text(9, 99), "xx", None)],
        "lang string, n_chars int",
    )
    data_dir = write_corpus(tmp_path, [], [benchmark_text, None])
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    clean_ids = [20, 21, 22, 23, 24]
    assert ids_by_stage == [
        [*clean_ids, 30, 31, 32, 33],
        [*clean_ids, 32, 33],
        [*clean_ids, 33],
        [*clean_ids, 33],
    ]
    texts[33] = f"{generate_text(33, 99)} [REDACTED]"
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs.collect()
    )

    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .orderBy("doc_id", "start")
        .collect()
    )
    encoded = load_vocabulary(get_vocabulary_path("word_bpe_49k.json")).encode_each(
        [texts[n] for n in ids_by_stage[-1]]
    )
    assert (
        b"".join(row.ids for row in chunks)
        == np.array([n for ids in encoded for n in (*ids, 1)], "<u4").tobytes()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 4, 5, 6]),
        ("near_duplicates", [1, 3, 5, 6]),
        ("decontamination", [1, 2, 3, 4, 6]),
        ("secret_redaction", [1, 2, 3, 4, 5, 6]),
        ("packing", [1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_names(
    spark, tmp_path, name, kept
):
    benchmark_text = generate_text(1, 30)
    clean_text = generate_text(6, 99)
    # The password is a dummy test value.
    texts = [
        None,
        "",
        generate_text(3, 99),
        generate_text(3, 99),
        f"{generate_text(5, 99)} {benchmark_text}",
        f"{clean_text} db://ann:not-real@db.invalid",
    ]
    rows = [*enumerate(texts, 1)] * 2 + [(3, None), (None, clean_text), (None, None)]
    extra_columns = {
        "meta.url": lit("x"),
        "two words": lit(None).cast("int"),
        "back`tick": expr("map(1, 2)"),
    }
    docs = documents(spark, rows).withColumns(
        extra_columns | {"_1": lit(1), "N_Chars": length("text")}
    )
    docs = docs.select(lit(0).alias("first"), "*").withColumnsRenamed(
        {"doc_id": "DOC_ID", "text": "Text"}
    )

    result_df = staged(
        dict(corpus_pipeline.STAGES)[name](
            spark, docs, write_corpus(tmp_path, [], [benchmark_text])
        ),
        name,
    )
    assert sorted(doc_id for (doc_id,) in result_df.select("doc_id").collect()) == kept
    if name != "packing":
        texts[5] = (
            f"{clean_text} [REDACTED]" if name == "secret_redaction" else texts[5]
        )
        assert result_df.dtypes == docs.dtypes
        for row in result_df.collect():
            text = texts[row.DOC_ID - 1]
            assert (row.Text, *row[-5:]) == (
                text,
                "x",
                None,
                {1: 2},
                1,
                None if text is None else len(text),
            )


class SimulatedInterruption(Exception):
    pass


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, tmp_path, monkeypatch
):
    rows = [
        *((seed, generate_text(seed, 900)) for seed in range(6)),
        (7, generate_text(1, 900)),
        (8, "short"),
    ]
    data_dir = write_corpus(tmp_path, rows, [generate_text(2, 30)])
    stages = corpus_pipeline.STAGES
    stages_by_run = []

    def limit_to_one_stage_per_run(name, stage):
        def wrapper(*args):
            if stages_by_run[-1]:
                raise SimulatedInterruption
            stages_by_run[-1].append(name)
            return stage(*args)

        return name, wrapper

    def run():
        stages_by_run.append([])
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [limit_to_one_stage_per_run(*stage) for stage in stages],
    )
    for _ in stages[1:]:
        with pytest.raises(SimulatedInterruption):
            run()
    retained_df = documents(spark, [rows[index] for index in (0, 1, 3, 4, 5)])
    expected = sorted(
        corpus_pipeline.pack_sequences(spark, retained_df, data_dir).collect()
    )
    assert sorted(run().collect()) == sorted(run().collect()) == expected
    assert stages_by_run == [*([name] for name, _ in stages), []]


def test_rebuilds_stale_or_incomplete_stages_and_all_downstream_stages(
    spark, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    built_stages = []

    def make_spy_stage(name):
        return name, lambda spark, docs, sf_dir: built_stages.append(name) or docs

    def run(**options):
        built_stages.clear()
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"), **options)
        return built_stages

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_spy_stage, stage_names))
    )
    data_dir = write_corpus(tmp_path, [(1, "text")])
    assert run() == stage_names
    (tmp_path / "stages" / "secret_redaction" / "v00000002").mkdir()
    assert run() == stage_names[3:]
    (tmp_path / "benchmark.parquet").touch()
    assert run() == stage_names[2:]
    write_corpus(tmp_path, [(1, "another text")])
    assert run() == stage_names
    assert run(refresh=True) == stage_names


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("module", "job"),
    [(credentials, queries.secret_scan), (licenses, queries.license_scan)],
)
def test_scan_plans_have_no_python_operators_or_cross_joins(
    spark, tiny_data, monkeypatch, module, job
):
    plans = []

    def record_plan_and_stage(df, label):
        plans.append(get_physical_plan(df))
        return staged(df, label)

    monkeypatch.setattr(module, "staged", record_plan_and_stage)
    monkeypatch.setattr("leadtime.llm.documents.staged", record_plan_and_stage)
    plans.append(get_physical_plan(job(spark, tiny_data)))
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
        if keyword in str(plans)
    ]
