"""Compare dataset queries with their reference SQL on typical, edge-case and empty tables."""

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_prose, write_tables
from weirhouse.expected import read_sql
from weirhouse.llm import queries
from weirhouse.llm.__main__ import main

SQL_DIR = Path(queries.__file__).parent / "sql"


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    repeated_lines = "a b c\n \n \na b c\r\na b c\n<#> a b c"
    mixed_whitespace_text = "\t" + make_prose(905, 119).replace(" ", " \n", 9)
    overlapping_docs = [
        (1, repeated_lines),
        (2, mixed_whitespace_text),
        (3, make_prose(905, 55)),
    ]
    html_bodies = [make_prose(1, 5000)] * 3 + [None, ""]
    tables = {
        "documents": EDGE_CASE_DOCUMENTS + overlapping_docs,
        "labels": [(905, 1, 0), (905, 1, None), (None, 1, 0), (2, None, None)],
        "benchmark": [
            (10, make_prose(905, 30)),
            (9, make_prose(905, 12).upper()),
            (None, "One!"),
            (4, None),
        ],
        "pages": [(n or None, None, html) for n, html in enumerate(html_bodies)],
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(params=["ordinary", "odd", "empty"])
def data_dir(request, datasets):
    if request.param == "ordinary":
        return str(datasets / "sf0.01")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.repeated_passages,
        queries.archived_pages,
        queries.benchmark_overlap,
    ],
)
def test_full_result_matches_sql(spark, data_dir, query):
    assert_matches_sql(query, spark, data_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.divergence_verdicts, "word_statistics"),
        (queries.document_shards, "document_sizes"),
    ],
)
def test_sql_expressible_columns_match_reference(spark, data_dir, query, statement):
    expected = run_sql(read_sql(SQL_DIR / f"{statement}.sql"), data_dir)
    assert_same_table(
        query(spark, data_dir).toArrow().select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    "query",
    [queries.cross_entropy_scores, queries.packed_documents, queries.page_texts],
)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty, query):
    assert not query(spark, empty).collect()


def test_keeps_all_documents_with_words_when_no_trusted_text_exists(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"documents": EDGE_CASE_DOCUMENTS})
    result_df = queries.perplexity_verdicts(spark, input_dir)
    matches_expected = [row.kept == (row.n_words > 0) for row in result_df.collect()]
    assert matches_expected == [True] * len(EDGE_CASE_DOCUMENTS)


def test_language_reference_includes_every_trusted_document(spark, tmp_path):
    rows = [(n, make_prose(n, 50), "rare") for n in range(10)] + [
        (10, make_prose(10, 300).upper(), "rare")
    ]
    input_dir = write_tables(
        tmp_path, {"documents": rows, "labels": [(n, 1, 0) for n in range(10)]}
    )
    result_rows = queries.divergence_verdicts(spark, input_dir).collect()
    assert all(row.word_distance is not None for row in result_rows)
    assert {row.doc_id for row in result_rows if row.kept} == set(range(10))


def test_cli_writes_report(spark, odd, tmp_path):
    main(["page_texts", odd, str(tmp_path / "report")])
    assert (
        spark.read.parquet(str(tmp_path / "report")).where("n_chars > 0").count() == 3
    )
