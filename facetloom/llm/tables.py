"""Corpus tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetloom.session import configure
from facetloom.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, selecting the columns in its schema and casting them to their declared types."""
    raw_df = configure(spark).read.parquet(table_path(data_dir, table_name))
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    return raw_df.select(
        *(raw_df[column].cast(data_type).alias(column) for column, data_type in fields)
    )
