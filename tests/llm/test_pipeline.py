"""Test the five pipeline stages on synthetic cases, and every job on an empty table."""

import re

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from basketcast.llm import chat, queries
from basketcast.sources.tables import read_table
from basketcast.workspace import create_small_frame
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, sha256

# The low-quality text and the credential are synthetic test data.
CLEAN_ROWS = [(n, generate_text(n, 200)) for n in range(20)]
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 200).replace(" ", " $$$ ")) for n in range(20, 30)
]
DUPLICATE_DOCS = [
    (30, generate_text(1, 200)),
    (31, generate_text(2, 200).upper() + " more"),
]
CONTAMINATED_DOC = (32, f"{generate_text(32, 100)} {generate_text(99, 20)}")
DOC_WITH_SECRET = (33, f"{generate_text(33, 100)} password=not-a-real-password")


def write_tables(spark, data_dir, rows):
    labels = [(n, int(n < 20)) for n in range(5, 28)]
    tables = {
        "documents": make_documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": create_small_frame(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_frame(
            spark, [(1, generate_text(99, 20))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            DOC_WITH_SECRET,
            *EDGE_CASE_ROWS,
        ],
    )
    monkeypatch.setattr(corpus_pipeline, "new_folder", lambda *_: f"{tmp_path}/stages")
    tokenized_rows = corpus_pipeline.run(spark, data_dir).collect()

    retained_ids = [*range(20), 33, 905, 905, None, 2**62]
    extra_ids_by_stage = [[30, 31, 32, 905], [32], [], []]
    for (name, _), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert stage_df.schema == read_table(spark, data_dir, "documents").schema
        stage_rows = stage_df.collect()
        assert sorted(repr(row.doc_id) for row in stage_rows) == sorted(
            map(repr, retained_ids + extra_ids)
        )
    assert [
        row.doc_id for row in stage_rows if row.text.endswith("password=[REDACTED]")
    ] == [33]
    assert all(row.n_chars == len(row.text) for row in stage_rows)
    assert sorted(row.decoded_sha256 for row in tokenized_rows) == sorted(
        sha256(row.text) for row in stage_rows
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.shard_assignments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_plans_avoid_python_udfs_and_cross_joins(spark, small_dir, capsys, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    queries.benchmark_overlap(spark, small_dir).explain()
    queries.quality_verdicts(spark, small_dir).explain()
    chat.format_windows(
        read_table(spark, small_dir, "conversations"), segment_turns=3
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
