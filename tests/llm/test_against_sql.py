"""Compare the audit jobs that have a SQL equivalent with DuckDB, on stored and edge-case rows."""

import pyarrow as pa
import pytest

from basketcast.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    query_duckdb,
    read_rows,
    collect_rows,
    write_rows,
)

REFERENCE_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}
EDGE_CASE_TEXTS = {
    ("documents", "doc_id"): [text for _, text in EDGE_CASE_ROWS],
    ("benchmark", "item_id"): [None, "", "one", "again, again"],
}


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for (table, id_column), texts in EDGE_CASE_TEXTS.items():
        edge_case_rows = [
            {id_column: -n, "text": text} for n, text in enumerate(texts, start=1)
        ]
        schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
        write_rows(folder, table, read_rows(small_dir, table) + edge_case_rows, schema)
    return str(folder)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_same_rows(
        collect_rows(job(spark, corpus_dir)),
        query_duckdb(corpus_dir, REFERENCE_SQL[job]),
    )
