"""Jaccard set-similarity self-join that avoids comparing all pairs.

Each set is assigned *signatures*, and only sets that share one are compared. There are two schemes:

- Pairs of rare tokens give no false negatives (prefix filtering: Xiao et al., 2008; Wang, Li and Feng, 2012).
  With a limited vocabulary, however, a fixed fraction of all pairs become candidates, so cost is quadratic.
- MinHash LSH bands (Broder, 1997; Indyk and Motwani, 1998) miss a pair with a small, known probability.
  Longer bands give fewer false positives, but more bands are needed to reach the same recall.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from facetloom.operators.relational import lookup_join, union_all
from facetloom.sources.workspace import materialize

# Prevents floating-point error from pushing a bound such as 0.8 * 5 past its exact integer value.
_ROUNDING_TOLERANCE = 1e-9
# Addresses in one city have a similarity of about 0.25, so bands of this length collide about once in a million.
HASHES_PER_BAND = 10


def find_similar_sets(
    sets: DataFrame,
    threshold: float,
    recall: float = 1.0,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find pairs of rows (``id``, distinct ``tokens``) whose exact ``similarity`` is at least ``threshold``.

    Each pair is returned at most once, as ``id_a`` and ``id_b``, with probability at least ``recall``. Uses
    prefix filtering if ``recall`` or ``threshold`` is 1, and MinHash LSH otherwise. ``sets`` is read several times.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    if 1 in (recall, threshold):
        prepared = materialize(_with_size_and_bitmap(_sort_tokens_by_frequency(sets)))
        # The smaller set of a similar pair shares a larger fraction of its tokens, so it needs fewer signatures.
        smaller = _build_prefix_signatures(prepared, 2 * threshold / (1 + threshold))
        larger = _build_prefix_signatures(prepared, threshold)
    else:
        num_bands = math.ceil(
            math.log1p(-recall) / math.log1p(-(threshold**hashes_per_band))
        )
        prepared = materialize(
            _with_size_and_bitmap(sets).withColumn(
                "bands", _build_lsh_band_keys(num_bands, hashes_per_band)
            )
        )
        signatures = prepared.select(
            "id", "size", "bits", explode("bands").alias("signature")
        )
        # Nearly all band keys are unique to one set, and pruning them by count is cheaper than joining them.
        shared_signatures = (
            signatures.groupBy("signature").count().where(col("count") > 1)
        )
        smaller = larger = materialize(
            lookup_join(signatures, shared_signatures, "signature", "left_semi")
        )

    pairs = _candidates(smaller, larger, threshold)
    for side in ("a", "b"):
        pairs = pairs.join(
            prepared.select("id", "tokens").toDF(f"id_{side}", f"tokens_{side}"),
            f"id_{side}",
        )
    intersection_size = size(array_intersect("tokens_a", "tokens_b"))
    similarity = intersection_size / (
        size("tokens_a") + size("tokens_b") - intersection_size
    )
    return pairs.select("id_a", "id_b", similarity.alias("similarity")).where(
        col("similarity") >= threshold
    )


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, tile: int = 2000
) -> DataFrame:
    """Perform a salted inner join for keys that are skewed on both sides. Each input is read twice.

    Each key's rows are salted into tiles of about ``tile`` by ``tile`` rows, which are joined independently.
    Adaptive query execution cannot handle this skew because it sees a join's input size, not its output size.
    """
    sides = {"_row": left, "_column": right}
    keys = union_all(
        df.select(join_key, lit(axis).alias("axis")) for axis, df in sides.items()
    )
    tile_counts = (
        ceil(count_if(col("axis") == axis) / tile).alias(f"{axis}s") for axis in sides
    )
    skewed_keys = materialize(
        keys.groupBy(join_key)
        .agg(*tile_counts)
        .where(col("_rows") * col("_columns") > 1)
    )

    def salt_and_replicate(salt_axis: str, replication_axis: str) -> DataFrame:
        df = sides[salt_axis]
        return (
            df.join(skewed_keys, join_key, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(salt_axis, pmod(xxhash64(*df.columns), col(f"{salt_axis}s")))
            .withColumn(
                replication_axis,
                explode(sequence(lit(0), col(f"{replication_axis}s") - 1)),
            )
            .drop("_rows", "_columns")
        )

    return (
        salt_and_replicate("_row", "_column")
        .join(salt_and_replicate("_column", "_row").hint("merge"), [join_key, *sides])
        .drop(*sides)
    )


def _with_size_and_bitmap(sets: DataFrame) -> DataFrame:
    """Add ``size`` and ``bits``, an XOR bitmap whose Hamming distance is a lower bound on differing tokens."""

    def flip_token_bit(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(
            call_function(
                "shiftleft", lit(1).cast("bigint"), pmod(F.hash(token), lit(64))
            )
        )

    bits = aggregate("tokens", lit(0).cast("bigint"), flip_token_bit)
    return sets.select("id", "tokens", size("tokens").alias("size"), bits.alias("bits"))


def _candidates(smaller: DataFrame, larger: DataFrame, threshold: float) -> DataFrame:
    """Find pairs that share a signature. Size and bitmap filters prune nearly all dissimilar pairs in the join."""

    def suffix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "signature",
            *(col(name).alias(f"{name}_{side}") for name in ("id", "size", "bits")),
        )

    size_a, size_b = col("size_a"), col("size_b")
    max_symmetric_diff = (size_a + size_b) * (
        (1 - threshold) / (1 + threshold)
    ) + _ROUNDING_TOLERANCE
    return (
        tiled_join(
            suffix_columns(smaller, "a"), suffix_columns(larger, "b"), "signature"
        )
        .where(bit_count(col("bits_a").bitwiseXOR(col("bits_b"))) <= max_symmetric_diff)
        .where(size_b - size_a <= max_symmetric_diff)
        .where((size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b"))))
        .select("id_a", "id_b")
        .distinct()
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select("id", explode("tokens").alias("token"))
    token_counts = lookup_join(tokens, tokens.groupBy("token").count(), "token")
    return token_counts.groupBy("id").agg(
        sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
    )


def _build_prefix_signatures(
    sorted_sets: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Emit a ``signature`` per token pair in the prefix, which holds the first two tokens shared with any match."""
    max_unshared = col("size") - ceil(
        col("size") * min_overlap_ratio - _ROUNDING_TOLERANCE
    ).cast("int")
    # Append a common sentinel so that sets needing only one shared token still produce a matching pair.
    prefix = F.slice(array_append("tokens", ""), 1, max_unshared + 2)
    return (
        sorted_sets.withColumn("prefix", prefix)
        .select("*", posexplode("prefix").alias("index", "first"))
        .withColumn(
            "second", explode(F.slice("prefix", col("index") + 2, size("prefix")))
        )
        .withColumn("signature", xxhash64("first", "second"))
    )


def _build_lsh_band_keys(num_bands: int, hashes_per_band: int) -> Column:
    """Build one LSH key per band by summing that band's MinHash values for ``tokens``."""
    # Multiplying by an odd number permutes the 64-bit integers.
    multipliers = (
        np.random.default_rng(0).integers(
            0, 2**64, (num_bands, hashes_per_band), np.uint64
        )
        | 1
    )

    def compute_band_keys(sets: pa.Array) -> pa.Array:
        tokens = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        band_keys = [
            sum(np.minimum.reduceat(tokens * multiplier, starts) for multiplier in band)
            for band in multipliers
        ]
        return pa.array(
            list(np.stack(band_keys, axis=1).view(np.int64)), pa.list_(pa.int64())
        )

    return arrow_udf(compute_band_keys, "array<bigint>")(
        transform("tokens", lambda token: xxhash64(token))
    )
