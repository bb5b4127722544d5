"""Test the reports on the sample corpus: exact reports against SQL, model-based reports on held-out rows."""

import zlib

import pyarrow as pa
import pytest

from facetloom.llm import queries, sql
from tests.llm.support import connect_duckdb
from tests.support.data import as_tuples, assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def query_one_row(data_dir: str, result_df, query: str) -> tuple:
    """Return the first row of a SQL query over the corpus and a report's output, registered as ``result``."""
    return (
        connect_duckdb(data_dir)
        .register("result", result_df.toArrow())
        .execute(query)
        .fetchone()
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.near_copies, sql.NEAR_DUPLICATES),
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.license_labels, sql.BASE_LICENSE_LABELS),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_exact_reports_match_reference_sql(spark, data_dir, report, statement):
    expected = connect_duckdb(data_dir).sql(statement)
    assert_same_rows(
        report(spark, data_dir).select(expected.columns), expected.fetchall()
    )


def test_base_likelihoods_match_reference_sql(spark, data_dir):
    result = queries.document_likelihoods(spark, data_dir).toArrow().sort_by("doc_id")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in result["doc_id"].to_pylist()
    ]
    connection = connect_duckdb(data_dir).register(
        "folds", pa.table({"doc_id": result["doc_id"], "held_out": held_out})
    )
    expected = sorted(connection.sql(sql.BASE_LIKELIHOODS).fetchall())
    assert as_tuples(result.drop_columns("score")) == [
        (*row[:-1], pytest.approx(row[-1])) for row in expected
    ]
    assert max(result["score"].to_pylist()) < 0


def test_contamination_flags_all_benchmark_quotes_with_few_false_positives(
    spark, data_dir
):
    query = """
        SELECT count_if(quotes), count_if(quotes AND contaminated), count_if(contaminated)
        FROM (SELECT doc_id, EXISTS (FROM benchmark WHERE contains(documents.text, text)) AS quotes FROM documents)
        JOIN result USING (doc_id)
    """
    positives, true_positives, flagged = query_one_row(
        data_dir, queries.benchmark_contamination(spark, data_dir), query
    )
    assert 0 < positives == true_positives <= flagged <= 1.1 * positives


def test_source_mix_is_within_half_a_document_of_each_target(spark, data_dir):
    query = """
        SELECT bool_and(abs(taken - target) <= longest / 2), sum(target) / sum(source_size), max(most_copies)
        FROM (
            SELECT source, target, source_size, sum(taken) AS taken, max(size) AS longest, max(copies) AS most_copies
            FROM result GROUP BY ALL
        )
    """
    all_within_tolerance, target_ratio, max_copies = query_one_row(
        data_dir, queries.source_mix(spark, data_dir), query
    )
    assert all_within_tolerance and target_ratio == pytest.approx(1) and max_copies <= 3


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    query = "SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert (
        query_one_row(data_dir, queries.document_languages(spark, data_dir), query)[0]
        >= 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    query = """
        SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)
        FROM result JOIN labels USING (doc_id) WHERE held_out
    """
    recall, false_positive_rate = query_one_row(
        data_dir, queries.toxicity_scores(spark, data_dir), query
    )
    assert recall >= 0.8 and false_positive_rate <= 0.02
