"""Test the corpus jobs and pipeline on sample tables and synthetic data with known defects."""

import json
import runpy

import duckdb
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from hazegrid import cli
from hazegrid.llm import jobs, jobs_sql
from hazegrid.llm.inputs import SCHEMAS, read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize(
    "job, name, statement",
    [
        (jobs.suffix_array_dedup, "documents", jobs_sql.REMOVED_REPEATS),
        (jobs.warc_round_trip, "pages", jobs_sql.ARCHIVED_PAYLOADS),
    ],
    ids=["repeats", "archive"],
)
def test_job_matches_reference_sql(spark, tiny_dir, tmp_path, job, name, statement):
    source = f"'{tiny_dir}/{name}.parquet'"
    path = tmp_path / f"{name}.parquet"
    duplicates_sql = f"(SELECT COLUMNS('_id') + 1000, COLUMNS(lambda c: c NOT LIKE '%_id') FROM {source} LIMIT 9)"
    null_rows_sql = f"(SELECT -1 - COLUMNS('.*_id') AS '\\0' FROM {source} LIMIT 3)"
    with duckdb.connect() as connection:
        connection.sql(
            f"FROM {source} UNION ALL {duplicates_sql} UNION ALL BY NAME {null_rows_sql}"
        ).write_parquet(str(path))
        connection.read_parquet(str(path)).create_view(name)
        assert_same_rows(
            job(spark, str(tmp_path)), connection.sql(statement).to_arrow_table()
        )


def test_cli_runs_job_and_writes_result(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "local_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "token_counts", "--input", tiny_dir, "--output", str(tmp_path)],
    )
    runpy.run_module("hazegrid.llm", run_name="__main__")
    counts = spark.read.parquet(str(tmp_path / "token_counts")).collect()
    assert len(counts) == read_corpus(spark, tiny_dir).count()
    assert {(row.n_tokens > 2048, row.over_limit) for row in counts} == {
        (True, True),
        (False, False),
    }


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = (
        jobs.language_id(spark, sample_dir)
        .filter("held_out")
        .join(read_corpus(spark, sample_dir), "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    labels_df = read_corpus(spark, sample_dir, "labels")
    held_out_df = (
        jobs.toxicity(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.7


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus: IDs 0-99 are clean except for low-quality multiples of five; 100-105 cover each defect."""
    input_dir = tmp_path_factory.mktemp("corpus")
    shared_passage = random_text(500, 60)
    benchmark_item = random_text(501, 40)
    texts = {
        n: random_text(n, 200).replace(" ", " " if n % 5 else "### ")
        for n in range(100)
    }
    texts |= {
        100: "too short",
        101: texts[1],
        102: texts[2].replace("ka", "KA").replace(" ", "\n"),
    }
    texts |= {
        103: f"{shared_passage}!{random_text(103, 200)}",
        104: f"{shared_passage}?{random_text(104, 200)}",
    }
    texts |= {105: f"{random_text(105, 200)} {benchmark_item}"}
    tables = {
        "documents": [
            (n, text, "xx", f"s{n % 3}", len(text)) for n, text in texts.items()
        ],
        "labels": [(n, int(n % 5 > 0), 0) for n in range(80)],
        "benchmark": [(0, benchmark_item)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


def test_each_stage_removes_expected_defects_and_rerun_reuses_output(
    spark, planted_dir, tmp_path
):
    mix_df = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    rows_by_stage = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]
    clean_ids = {n for n in range(100) if n % 5}
    assert [df.columns for df in stage_dfs] == [DOCUMENT_COLUMNS] * 4
    defect_ids_by_stage = [set(rows) ^ clean_ids for rows in rows_by_stage]
    assert defect_ids_by_stage == [
        {101, 102, 103, 104, 105},
        {103, 104, 105},
        {103, 104, 105},
        {103, 104},
    ]
    assert all(rows_by_stage[3][n] == rows_by_stage[0][n] for n in [*clean_ids, 103])
    assert (rows_by_stage[3][104].text, rows_by_stage[3][104].n_chars) == (
        f"?{random_text(104, 200)}",
        len(random_text(104, 200)) + 1,
    )

    n_words = sum(len(row.text.split()) for row in rows_by_stage[3].values())
    assert sum(len(row.text.split()) for row in mix_df.collect()) == pytest.approx(
        1.5 * n_words, abs=300
    )
    assert (
        corpus_pipeline.run(spark, planted_dir, str(tmp_path)).inputFiles()
        == mix_df.inputFiles()
    )
    row_counts = json.loads((tmp_path / "reports" / "rows_by_stage.json").read_text())
    assert list(row_counts.values()) == [106, 85, 83, 83, 82, mix_df.count()]


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 5),
        ("simhash_near_dedup", 7),
        ("suffix_array_dedup", 11),
        ("benchmark_decontamination", 11),
    ],
)
def test_filter_stages_leave_retained_edge_case_rows_unchanged(
    spark, planted_dir, name, n_rows
):
    rows = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    stage = dict(corpus_pipeline.STAGES)[name]
    retained_rows = sort_rows(
        stage(spark, documents(spark, rows, SCHEMAS["documents"]), planted_dir)
    )
    assert len(retained_rows) == n_rows and set(retained_rows) <= set(rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, planted_dir, stage):
    result_df = stage(spark, documents(spark, [], SCHEMAS["documents"]), planted_dir)
    assert result_df.columns[:5] == DOCUMENT_COLUMNS and result_df.collect() == []
