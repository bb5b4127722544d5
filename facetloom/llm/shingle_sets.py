"""Build the candidate word shingle sets for a similarity join.

Identical sets are deduplicated. Sets with too many unique shingles to meet the threshold are pruned, which
leaves only a small fraction in most corpora. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from facetloom.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64
from facetloom.llm.columns import broadcast_if_small, null_safe_join, text_or_empty
from facetloom.llm.set_skipping import JaccardThreshold
from facetloom.llm.words import apply_text_udf, spaced_words
from facetloom.operators.relational import first_per_key, lookup_join
from facetloom.sources.workspace import materialize

# Composite key that identifies a row even when IDs are null or duplicated.
ROW_KEY = ["doc_id", "text_key"]


def text_key() -> Column:
    return xxhash64(text_or_empty()).alias("text_key")


def compute_set_signatures(
    documents: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each row a unique ID and compute its shingle set's ``size``, 128-bit ``digest`` and ``witnesses``.

    ``witnesses`` is the sample of a set's shingles that fall in a fixed hash range. The range is wide enough to
    prune a typical text from the sample alone; sets that cannot be pruned this way are checked in full.
    """
    sample_fraction = 5 / 3 * (1 - threshold.part / threshold.whole)
    signatures = documents.select(
        "doc_id", text_key(), _shingle_set(shingle_words, sample_fraction).alias("set")
    )
    with_row_ids = signatures.select(
        *ROW_KEY, monotonically_increasing_id().alias("row"), "set.*"
    )
    return materialize(with_row_ids.withColumnRenamed("shingles", "witnesses"))


def distinct_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate sets by digest, keeping the first row's key and row ID (as ``set``) and counting ``copies``."""
    aggregates = F.count("*").alias("copies"), F.min("doc_id").alias("least_id")
    deduplicated = first_per_key(
        signatures.drop("witnesses"), ["digest"], ["row"], *aggregates
    )
    return materialize(deduplicated.withColumnRenamed("row", "set"))


def find_candidate_sets(
    documents: DataFrame,
    signatures: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return the sets with enough shared shingles to possibly match, with those ``shingles`` sorted rarest first."""
    sampled_shingles = signatures.select("row", explode("witnesses").alias("shingle"))
    shingle_stats = sampled_shingles.groupBy("shingle").agg(
        F.min("row").alias("set"), F.count("*").alias("copies")
    )
    # A shingle is unique to its first set if its frequency equals that set's number of copies.
    unique_counts = shingle_stats.groupBy("set", "copies").agg(
        F.count("*").alias("unshared")
    )
    max_overlap = col("size") - coalesce("unshared", lit(0))
    candidates = sets.where(col("size") > 0).join(
        unique_counts, ["set", "copies"], "left"
    )
    candidates = materialize(
        candidates.where(threshold.could_link(max_overlap, col("size")))
    )

    texts = documents.select("doc_id", text_key(), "text")
    texts = null_safe_join(
        texts, broadcast_if_small(candidates.select(*ROW_KEY, "set")), ROW_KEY
    )
    shingles = _shingle_set(shingle_words, share=1)["shingles"].alias("shingles")
    full_sets = materialize(texts.dropDuplicates(["set"]).select("set", shingles))
    postings = full_sets.select("set", explode("shingles").alias("shingle"))
    shared = lookup_join(
        postings,
        postings.groupBy("shingle").count().where(col("count") > 1),
        "shingle",
        "inner",
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    sorted_sets = (
        shared.groupBy("set")
        .agg(rarest_first)
        .join(candidates.select("set", "size", "copies"), "set")
    )
    return materialize(
        sorted_sets.where(
            threshold.could_link(size("shingles").cast("bigint"), col("size"))
        )
    )


def _shingle_set(shingle_words: int, share: float) -> Column:
    """Return a struct of the text's shingle set size, digest and shingles in the lowest ``share`` of the hash space."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def build_signatures(texts: pa.Array) -> pa.Array:
        sets = list(_hash_shingle_sets(texts, shingle_words))
        samples = [shingles[shingles <= max_hash] for shingles in sets]
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ),
            "shingles": to_list_array(
                np.concatenate(samples).view(np.int64), list(map(len, samples))
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return apply_text_udf(
        build_signatures,
        "struct<size: bigint, digest: binary, shingles: array<bigint>>",
    )


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = spaced_words(texts)
    word_hashes = words.hashes()
    shingles = _ngram_hashes(word_hashes, shingle_words)
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= shingle_words:
            text_shingles = np.sort(shingles[start : start + count - shingle_words + 1])
            yield text_shingles[
                np.append(True, text_shingles[1:] != text_shingles[:-1])
            ]
        else:
            yield _ngram_hashes(word_hashes[start : start + count], count)


def _ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words."""
    ngrams = word_hashes
    for offset in range(1, length):
        ngrams = mix64(ngrams[:-1] * GOLDEN_GAMMA + word_hashes[offset:])
    return ngrams
