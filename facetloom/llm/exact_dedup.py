"""Exact deduplication with an extendible hash index on shared storage, using only built-in Spark expressions.

Each text is keyed by a 64-bit hash. The directory maps a key's leading bits to a bucket, which covers a key
range. An overflowing bucket is split on the next bit, and the directory doubles if that bucket's local depth
already equals the global depth (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each bucket is processed by one task, which compares texts with the same key byte for byte and writes one
entry per distinct text. Hash collisions are resolved by chaining, so the hash determines partitioning but
never equality. Each text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from facetloom.llm.columns import broadcast_if_small, text_or_empty
from facetloom.operators.relational import lookup_join
from facetloom.sources.workspace import Workspace, materialize

# Cap the directory at four million slots because it is broadcast. Beyond that, buckets grow instead of splitting.
_MAX_DEPTH = 22
_BUCKETS_PER_TASK = 4
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class TextIndex:
    """The two persisted tables of an index and the hash function used to build it.

    ``directory`` has one row per ``slot`` (the first ``depth`` bits of a key), with its ``bucket`` and
    ``local_depth`` (the number of leading bits shared by all keys in the bucket). ``entries`` has one row per
    distinct ``text``, with its ``bucket``, ``key``, ``link`` (position in the key's collision chain),
    ``chain_length``, ``group_size`` and ``keeper`` (the retained row, without its text).
    """

    directory: DataFrame
    depth: int
    entries: DataFrame
    key_of: Callable[[Column], Column]


def build_index(
    documents: DataFrame,
    index_path: str | None = None,
    *,
    bucket_bytes: int | None = None,
    key_of: Callable[[Column], Column] = xxhash64,
) -> TextIndex:
    """Index the texts of ``documents`` at ``index_path``, by default a new folder on the cluster's shared storage.

    Buckets are split until they hold at most ``bucket_bytes``, by default a quarter of an average shuffle
    partition. Texts are compared byte for byte regardless of length, and null equals the empty string. Among
    duplicates, the row with the largest ``doc_id`` is retained. Null IDs sort lowest, and the other columns
    break ties. Empty input gives an empty index.
    """
    workspace = Workspace(documents.sparkSession, index_path)
    keyed_df = _to_singleton_groups(documents).withColumn("key", key_of(col("text")))
    key_sizes_df = materialize(
        keyed_df.groupBy("key").agg(
            F.sum(octet_length("text") + _BYTES_PER_ROW).alias("bytes")
        )
    )
    if bucket_bytes is None:
        n_buckets = _BUCKETS_PER_TASK * int(
            workspace.spark.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_bytes = (
            key_sizes_df.agg(F.sum("bytes")).first()[0] or 0
        ) // n_buckets + 1

    # Splitting a bucket cannot separate copies of the same text, so pre-aggregate hot keys before the shuffle.
    hot_key_bytes = bucket_bytes / 4
    hot_keys_df = broadcast_if_small(
        materialize(key_sizes_df.where(col("bytes") > hot_key_bytes).select("key"))
    )
    preaggregated_df = _merge_duplicate_groups(
        keyed_df.join(hot_keys_df, "key", "left_semi"), "key"
    )
    groups_df = keyed_df.join(hot_keys_df, "key", "left_anti").unionByName(
        preaggregated_df
    )

    directory_df, depth = _grow_directory(
        key_sizes_df.withColumn("bytes", least("bytes", lit(hot_key_bytes))),
        bucket_bytes,
    )
    directory_df = workspace.save("directory", directory_df)
    deduped_df = _merge_duplicate_groups(
        _assign_buckets(groups_df, directory_df, depth).repartition("bucket"),
        "bucket",
        "key",
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("text")
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries_df = deduped_df.withColumns(
        {
            "link": row_number().over(chain_window),
            "chain_length": count("*").over(full_chain_window),
        }
    )
    return TextIndex(directory_df, depth, workspace.save("buckets", entries_df), key_of)


def drop_exact_duplicates(
    documents: DataFrame, index_path: str | None = None, **options
) -> DataFrame:
    """Return one row per distinct text, with all columns regardless of name. See ``build_index`` for which row is kept."""
    entries_df = build_index(documents, index_path, **options).entries
    restored_row = col("keeper").withField("text", concat("keeper.text", "text"))
    return entries_df.select(restored_row.alias("row")).select("row.*")


def exact_duplicates(
    documents: DataFrame, index_path: str | None = None, **options
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept``, and ``text_sha256``.

    See ``build_index`` for the equality and retention rules. Exactly one row per group is marked as kept, even
    if that row has identical copies. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    index = build_index(texts_df, index_path, **options)
    rows_df = materialize(
        _lookup_index_entries(texts_df, index).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    retained_df = rows_df.groupBy("key", "link").agg(
        max_by("row", struct("doc_id", "row")).alias("kept_row")
    )
    groups_df = index.entries.select(
        "key",
        "link",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        sha2("text", 256).alias("text_sha256"),
    )
    is_kept = (col("row") == col("kept_row")).alias("kept")
    joined_df = lookup_join(
        rows_df, groups_df.join(retained_df, ["key", "link"]), ["key", "link"], "inner"
    )
    return joined_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _to_singleton_groups(documents: DataFrame) -> DataFrame:
    """Convert each row to a group of size one. Inside ``keeper``, non-null text is emptied and null is preserved."""
    retained_row = struct("*").withField("text", when(col("text").isNotNull(), ""))
    return documents.select(
        text_or_empty().alias("text"),
        retained_row.alias("keeper"),
        lit(1).alias("group_size"),
    )


def _merge_duplicate_groups(groups_df: DataFrame, *group_cols: str) -> DataFrame:
    sort_key = struct("keeper.doc_id", col("keeper").cast("string"))
    retained_row = max_by("keeper", sort_key).alias("keeper")
    return groups_df.groupBy(*group_cols, "text").agg(
        retained_row, F.sum("group_size").alias("group_size")
    )


def _assign_buckets(df: DataFrame, directory_df: DataFrame, depth: int) -> DataFrame:
    slot = shiftrightunsigned("key", 64 - depth)
    return df.withColumn("slot", slot).join(broadcast(directory_df), "slot")


def _grow_directory(
    key_sizes_df: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Start with the minimum bucket count for the data size, then split overflowing buckets until none remain."""
    total_bytes = key_sizes_df.agg(F.sum("bytes")).first()[0] or 0
    depth = min(max(int(total_bytes // bucket_bytes).bit_length(), 1), _MAX_DEPTH)
    slots_df = key_sizes_df.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while True:
        # A bucket ID is a leading 1 bit followed by the common prefix of the bucket's keys.
        directory_df = materialize(
            slots_df.withColumn(
                "bucket", expr(f"(slot + {1 << depth}) >> ({depth} - local_depth)")
            )
        )
        bucket_sizes_df = (
            _assign_buckets(key_sizes_df, directory_df, depth)
            .groupBy("bucket", "local_depth")
            .agg(F.sum("bytes").alias("bytes"))
        )
        overflow_df = materialize(
            bucket_sizes_df.where(
                (col("bytes") > bucket_bytes) & (col("local_depth") < _MAX_DEPTH)
            )
        )
        max_local_depth = overflow_df.agg(F.max("local_depth")).first()[0]
        if max_local_depth is None:
            return directory_df, depth
        local_depth = (col("local_depth") + col("bytes").isNotNull().cast("int")).alias(
            "local_depth"
        )
        slots_df = directory_df.join(
            overflow_df, ["bucket", "local_depth"], "left"
        ).select("slot", local_depth)
        if max_local_depth == depth:
            child_slots = array(col("slot") * 2, col("slot") * 2 + 1)
            slots_df = slots_df.withColumn("slot", explode(child_slots))
            depth = depth + 1


def _lookup_index_entries(texts_df: DataFrame, index: TextIndex) -> DataFrame:
    """Look up the ``key`` and ``link`` of each indexed row. Text is shuffled only for keys with hash collisions."""
    collisions_df = materialize(
        index.entries.where(col("chain_length") > 1).select("key", "text", "link")
    )
    collision_keys_df = broadcast_if_small(
        collisions_df.where(col("link") == 1).select("key", lit(True).alias("collides"))
    )
    keyed_df = texts_df.withColumn("key", index.key_of(col("text"))).join(
        collision_keys_df, "key", "left"
    )
    probe_df = keyed_df.select(
        "doc_id", "key", when(col("collides"), col("text")).alias("text")
    )
    return (
        probe_df.join(collisions_df, ["key", "text"], "left")
        .select("doc_id", "key", "link")
        .fillna(1, ["link"])
    )
