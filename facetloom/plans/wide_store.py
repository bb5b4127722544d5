"""Wide store jobs. Internal metadata is stored but never included in job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from facetloom.operators import wide
from facetloom.operators.relational import union_all
from facetloom.sources.inputs import read_facet_tables, read_table
from facetloom.sources.workspace import Workspace
from facetloom.streaming.replay import replay
from facetloom.streaming.wide_store import FacetFeedSplitter, WideRowMerger


def wide_row_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay cell-level writes in arrival order, upsert them into one row per user and return the full table."""
    return replay(
        WideRowMerger(Workspace(spark, output)), data_dir, "wide_updates"
    ).read()


def wide_updates_to_facet_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the stream of writes into one keyed change feed per facet and return the feeds."""
    return replay(
        FacetFeedSplitter(Workspace(spark, output)), data_dir, "wide_updates"
    ).read()


def user_point_lookup(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Fetch one user's documents from the source tables and the wide store.

    The key filter is pushed down to every scan. ``user_id`` defaults to the smallest ID in the wide store.
    """
    writes_df = read_table(spark, data_dir, "wide_updates")
    if user_id is None:
        user_id = writes_df.agg(F.min("user_id")).first()[0]
    user_filter = col("user_id") == lit(user_id)
    relational_dfs = [
        facet_df.where(user_filter)
        .toDF("user_id", "document", "written_at")
        .withColumns({"store": lit("relational"), "facet": lit(facet)})
        for facet, facet_df in read_facet_tables(spark, data_dir).items()
    ]
    cells_df = wide.to_published_documents(
        wide.newest_cells(wide.to_partial_rows(writes_df.where(user_filter)))
    )
    documents_df = union_all(
        [*relational_dfs, cells_df.withColumn("store", lit("wide"))]
    )
    return documents_df.select("user_id", "store", "facet", "document", "written_at")
