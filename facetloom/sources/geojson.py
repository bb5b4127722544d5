"""Readers that load GeoJSON address files into the schemas of the address input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single newline-delimited GeoJSON file into ``line_no`` and ``line_text`` columns.

    The file is read in parallel. Line numbers increase in file order but may have gaps: each split is
    numbered starting from twice its byte offset, so its numbers cannot overlap those of earlier splits.
    """
    lines_df = spark.read.text(path)
    if len(lines_df.inputFiles()) > 1:
        raise ValueError(
            f"Lines have an order only within one file, but {path} holds several."
        )
    indexed_df = lines_df.select(
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
    )
    split_row_number = row_number().over(
        Window.partitionBy("split_start").orderBy("read_order")
    )
    return indexed_df.select(
        (2 * col("split_start") + split_row_number).alias("line_no"), "line_text"
    )


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read whole multi-line GeoJSON files into ``file_no`` and ``file_text`` columns, numbered in path order."""
    texts_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", col("value").alias("file_text")
    )
    paths_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    # The unpartitioned window runs in one task but sorts only file paths, which Spark lists on the driver anyway.
    file_numbers_df = paths_df.withColumn(
        "file_no", row_number().over(Window.orderBy("file_path")).cast("bigint")
    )
    return texts_df.join(file_numbers_df, "file_path").select("file_no", "file_text")
