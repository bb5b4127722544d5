"""Substring and edit-distance joins, implemented as exact equi-joins.

Using either predicate directly as a join condition forces Spark to compare all pairs of rows. Instead,
each side derives join keys from its own text, and only rows with matching keys are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnull,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from facetloom.functions.text import ngrams
from facetloom.sources.workspace import materialize

MIN_NEEDLE_LENGTH = 3
LONG_TEXT_THRESHOLD = 48


class SubstringIndex:
    """Reusable trigram index for multi-pattern substring search.

    ``needles`` has a ``needle`` column of search strings, each at least three characters long, plus any other
    columns. Indexing their first and last trigrams gives the candidate start offsets and lengths in a text.
    Only those substrings, a handful per text, are joined with the needles. The index size is bounded by the
    alphabet rather than by the number of needles; Spark broadcasts it if its materialized size allows.
    """

    def __init__(self, needles: DataFrame):
        self.needles = materialize(needles)
        gram_size = lit(MIN_NEEDLE_LENGTH)
        boundary_grams = array(
            struct(
                F.left("needle", gram_size).alias("gram"),
                length("needle").alias("length"),
            ),
            struct(
                F.right("needle", gram_size).alias("gram"),
                lit(None).cast("int").alias("length"),
            ),
        )
        self._grams = materialize(
            self.needles.select(inline(boundary_grams))
            .distinct()
            .groupBy("gram")
            .agg(
                collect_list("length").alias("lengths"),
                bool_or(isnull("length")).alias("ends_needle"),
            )
        )

    def find_in(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Return one row per occurrence, with the needle's columns and those of ``texts`` except ``text_col``."""
        passthrough_cols = [name for name in texts.columns if name != text_col]
        candidates = (
            texts.select(
                "*",
                posexplode(ngrams(text_col, MIN_NEEDLE_LENGTH)).alias("offset", "gram"),
            )
            .join(self._grams, "gram")
            .select(
                *passthrough_cols,
                text_col,
                "offset",
                explode("lengths").alias("length"),
            )
            .select(
                *passthrough_cols,
                "length",
                substring(text_col, col("offset") + 1, col("length")).alias("needle"),
            )
            .where(length("needle") == col("length"))
            .withColumn("gram", F.right("needle", lit(MIN_NEEDLE_LENGTH)))
            .join(self._grams.where("ends_needle"), "gram", "left_semi")
        )
        return candidates.select(*passthrough_cols, "needle").join(
            self.needles, "needle"
        )


def edit_distance_join(
    queries: DataFrame,
    known: DataFrame,
    blocking_cols: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Return all pairs of query and known strings within a Levenshtein distance of ``max_distance``.

    ``queries`` has a ``typed`` column and ``known`` has a ``known`` column. Pairs must match on ``blocking_cols``.
    Strings within that distance become equal after at most ``max_distance`` deletions from each (symmetric
    delete), so distinct strings are joined on their deletion variants and only those candidates are verified.
    Long strings have too many variants, so they are split into ``max_distance + 1`` segments instead, at
    least one of which must be unedited.
    """
    queries = queries.select(*blocking_cols, "typed").distinct()
    known = known.select(*blocking_cols, "known").distinct()
    left = _hash_deletion_variants(
        queries.where(length("typed") <= LONG_TEXT_THRESHOLD + max_distance),
        "typed",
        max_distance,
    ).union(
        _pieces(
            queries.where(length("typed") > LONG_TEXT_THRESHOLD - max_distance),
            "typed",
            max_distance + 1,
            max_distance,
        )
    )
    right = _hash_deletion_variants(
        known.where(length("known") <= LONG_TEXT_THRESHOLD), "known", max_distance
    ).union(
        _pieces(
            known.where(length("known") > LONG_TEXT_THRESHOLD),
            "known",
            max_distance + 1,
            0,
        )
    )
    return (
        left.join(right.hint("merge"), ["remainder", *blocking_cols])
        .drop("remainder")
        .distinct()
        .withColumn("distance", levenshtein("typed", "known", max_distance))
        .where(col("distance") >= 0)
    )


def _pieces(
    df: DataFrame, text_col: str, num_segments: int, tolerance: int
) -> DataFrame:
    """Hash equal-length segments as ``remainder``, varying the text length and offsets by up to ``tolerance``."""
    segment_length = floor(col("length") / num_segments).cast("int")
    segment = substring(
        text_col, col("index") * segment_length + col("shift") + 1, segment_length
    )
    return (
        df.withColumn(
            "length",
            explode(
                sequence(length(text_col) - tolerance, length(text_col) + tolerance)
            ),
        )
        .withColumn("index", explode(sequence(lit(0), lit(num_segments - 1))))
        .withColumn("shift", explode(sequence(lit(-tolerance), lit(tolerance))))
        .select(*df.columns, xxhash64("length", "index", segment).alias("remainder"))
    )


def _hash_deletion_variants(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Emit a ``remainder`` hash for each variant of the text with up to ``max_deletions`` characters deleted."""
    input_cols = df.columns
    df = df.select(*input_cols, col(text_col).alias("rest"), lit(1).alias("at"))
    for _ in range(max_deletions):
        # Positions are non-decreasing, so each combination is generated once. Deleting past the end is a no-op.
        positions = sequence(col("at"), length("rest") + 1)
        df = df.select(*input_cols, "rest", explode(positions).alias("at"))
        df = df.withColumn("rest", overlay("rest", lit(""), "at", 1))
    return df.select(*input_cols, xxhash64("rest").alias("remainder"))
