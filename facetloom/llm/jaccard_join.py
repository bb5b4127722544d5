"""Exact Jaccard similarity self-join of documents on word shingles, and its connected components.

Spark filters the corpus down to candidate sets (``shingle_sets``) and groups them into blocks of related
sets. Prefix filtering pairs two blocks only if their prefixes share a shingle early enough. Block pairs are
split into tiles of bounded size, and one task joins each tile by set-relation skipping (``set_skipping``).
A tile emits groups and match counts instead of pairs.

A family of near-duplicates that spans many tiles is compared with its pivot: the shingles present in most of
its sets. Sets close enough to the pivot are guaranteed to match each other, so they need no pairwise
comparison. The rest of such a family is compared tile by tile, at quadratic cost.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from facetloom.llm.columns import broadcast_if_small, null_safe_join
from facetloom.llm.set_skipping import JaccardThreshold, join_tile
from facetloom.llm.shingle_sets import (
    ROW_KEY,
    compute_set_signatures,
    distinct_sets,
    find_candidate_sets,
    text_key,
)
from facetloom.operators.graph import find_connected_components
from facetloom.operators.relational import first_per_key, lookup_join
from facetloom.session import enabled
from facetloom.sources.workspace import materialize_with_cleanup, materialize

# Even a small set costs a probe, so it counts as at least this many shingles toward a tile's capacity.
_MIN_WEIGHT = 256
_CORE_BAND = -1


def jaccard_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = 1 << 17,
) -> DataFrame:
    """Cluster documents whose shingle sets meet the Jaccard ``similarity`` threshold, with no false negatives.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and
    ``n_links`` (the number of other rows it matches directly). A task holds about twice ``tile_shingles`` shingles.

    Texts are split on ASCII whitespace, ASCII-lowercased and never truncated. A text shorter than a shingle
    yields one shingle. A null text or one without words matches nothing. Otherwise, duplicate rows match each
    other. ``component_id`` is null only if all ids in the component are null. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    components = _assign_components(
        documents, shingle_words, JaccardThreshold.of(similarity), tile_shingles
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = 1 << 17,
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``jaccard_components``, preserving all columns.

    Ties on id are broken by row content, and exact duplicates are kept once. Texts without words are all kept.
    """
    assign_components = partial(
        _assign_components,
        documents,
        shingle_words,
        JaccardThreshold.of(similarity),
        tile_shingles,
    )
    duplicate_keys = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_duplicate_keys(materialize(assign_components())),
    )
    packed = documents.select("doc_id", text_key(), struct("*").alias("row"))
    unaffected = null_safe_join(
        packed, broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    )
    duplicates = null_safe_join(
        packed,
        broadcast_if_small(duplicate_keys.where("one_stays")),
        ROW_KEY,
        "left_semi",
    )
    deduplicated = first_per_key(
        duplicates, ROW_KEY, [col("row").withField("text", lit("")).cast("string")]
    )
    return unaffected.unionByName(deduplicated).select("row.*")


def _find_duplicate_keys(components: DataFrame) -> DataFrame:
    """Return the keys that have rows to drop, with ``one_stays`` set if one of their rows must be kept."""
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)
    representatives = components.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    by_key = lookup_join(components, representatives, "component").groupBy(*ROW_KEY)
    key_stats = by_key.agg(
        bool_or(sort_key == col("leader")).alias("one_stays"), count("*").alias("rows")
    )
    return key_stats.where(~col("one_stays") | (col("rows") > 1)).drop("rows")


def _assign_components(
    documents: DataFrame, shingle_words: int, threshold: JaccardThreshold, capacity: int
) -> DataFrame:
    # Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    with enabled(
        documents.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    ):
        signatures = compute_set_signatures(documents, shingle_words, threshold)
        sets = distinct_sets(signatures)
        matches = _join_sets(
            find_candidate_sets(documents, signatures, sets, shingle_words, threshold),
            threshold,
            capacity,
        )

    labels = find_connected_components(
        matches.select(col("set").alias("node"), "group")
    ).toDF("set", "component")
    link_counts = matches.groupBy("set").agg(F.sum("links").alias("links"))
    labelled = (
        sets.where(col("size") > 0)
        .join(labels, "set", "left")
        .join(link_counts, "set", "left")
    )
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    component = coalesce("component", "set").alias("component")
    labelled = materialize(labelled.select("digest", component, "least_id", n_links))
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup_join(
        signatures, lookup_join(labelled, component_ids, "component"), "digest"
    ).select(
        *ROW_KEY,
        col("size").alias("n_shingles"),
        coalesce("component", "row").alias("component"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _join_sets(
    sets: DataFrame, threshold: JaccardThreshold, capacity: int
) -> DataFrame:
    """Self-join the sets into rows of a ``set``, a connected ``group`` it belongs to, and an additive ``links`` count."""
    members = _assign_blocks(sets, threshold, capacity)
    totals = ceil(F.sum("weight") / capacity).alias("slices"), F.sum("copies").alias(
        "all_copies"
    )
    blocks = materialize(
        members.groupBy("block").agg(F.min("set").alias("group"), *totals)
    )
    tiles = _replicate_to_tiles(
        members,
        blocks.select("block", "slices"),
        _find_candidate_block_pairs(members, threshold),
    )
    joined = tiles.groupBy("tile").applyInArrow(
        lambda tile: join_tile(tile, threshold),
        "set bigint, group bigint, links bigint",
    )
    core = members.where(col("block.band") == _CORE_BAND).join(blocks, "block")
    return materialize(
        joined.union(core.select("set", "group", col("all_copies") - col("copies")))
    )


def _explode_prefixes(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per prefix ``shingle``, with the number of shingles ``remaining`` from that position on.

    The prefix holds every shingle that could be the first one shared with a matching set.
    """
    length = size("shingles").cast("bigint")
    prefix = F.slice(
        "shingles",
        1,
        (length - ceil(col("size") * threshold.part / threshold.whole) + 1).cast("int"),
    )
    exploded = sets.select("*", posexplode(prefix).alias("position", "shingle"))
    return exploded.withColumn("remaining", length - col("position")).drop("shingles")


def _assign_blocks(
    sets: DataFrame, threshold: JaccardThreshold, capacity: int
) -> DataFrame:
    """Assign each set a ``block``: its family, split into a core and size bands if the family exceeds a tile.

    The family key is the set's prefix shingle with the longest posting list, which related sets usually share.
    """
    prefixes = _explode_prefixes(sets, threshold).select("set", "shingle")
    postings = lookup_join(
        prefixes,
        prefixes.groupBy("shingle").count().where(col("count") > 1),
        "shingle",
        "inner",
    )
    families = postings.groupBy("set").agg(
        max_by("shingle", struct("count", "shingle")).alias("family")
    )
    weight = least(greatest(size("shingles"), lit(_MIN_WEIGHT)), lit(capacity))
    members = materialize(sets.join(families, "set").withColumn("weight", weight))

    core = _find_core_sets(members, threshold, capacity)
    non_core = (
        members.join(core, "set", "left_anti")
        .groupBy("family", "size")
        .agg(F.sum("weight").alias("weight"))
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("family").orderBy("size")
    ) - col("weight")
    bands = non_core.select(
        "family", "size", floor(preceding_weight / capacity).alias("band")
    ).where(col("band") > 0)
    banded = lookup_join(members, bands, ["family", "size"]).join(core, "set", "left")
    band = when(col("in_core"), _CORE_BAND).otherwise(coalesce("band", lit(0)))
    return materialize(
        banded.select(
            *sets.columns, "weight", struct("family", band.alias("band")).alias("block")
        )
    )


def _find_core_sets(
    members: DataFrame, threshold: JaccardThreshold, capacity: int
) -> DataFrame:
    """Find the sets in oversized families that are so close to the family's pivot that any two of them match.

    The intersection of two sets is at least the pivot minus the shingles each lacks, and their union is at most
    the pivot plus the shingles each adds. So it suffices that each set would match one that deviates from the
    pivot by the same amount, but in different shingles.
    """
    families = members.groupBy("family").agg(
        count("*").alias("sets"), F.sum("weight").alias("total")
    )
    oversized = lookup_join(
        members, families.where(col("total") > capacity), "family", "inner"
    )
    exploded = oversized.select("family", "sets", explode("shingles").alias("shingle"))
    majority_shingles = (
        exploded.groupBy(*exploded.columns)
        .count()
        .where(2 * col("count") > col("sets"))
    )
    with_pivot = lookup_join(
        members,
        majority_shingles.groupBy("family").agg(collect_list("shingle").alias("pivot")),
        "family",
        "inner",
    )
    overlap = size(array_intersect("shingles", "pivot")).cast("bigint")
    in_core = threshold.links(2 * overlap - size("pivot"), col("size"), col("size"))
    return materialize(
        with_pivot.where(in_core).select("set", lit(True).alias("in_core"))
    )


def _find_candidate_block_pairs(
    members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the block pairs that may contain matching sets, including self-pairs for non-core blocks.

    A block's entries in a posting list are aggregated to their best position, so they are pruned together.
    """
    max_partner_size = F.max(
        threshold.largest_partner(col("remaining"), col("size"))
    ).alias("reach")
    entries = _explode_prefixes(members, threshold).groupBy("shingle", "block")
    postings = materialize(entries.agg(F.min("size").alias("size"), max_partner_size))
    other_postings = postings.toDF("shingle", "other", "other_size", "other_reach")
    sizes_compatible = (col("other_size") <= col("reach")) & (
        col("size") <= col("other_reach")
    )
    is_core_self_pair = (col("block") == col("other")) & (
        col("block.band") == _CORE_BAND
    )
    return (
        postings.join(other_postings, "shingle")
        .where(sizes_compatible & ~is_core_self_pair)
        .select("block", "other")
        .distinct()
    )


def _replicate_to_tiles(
    members: DataFrame, slice_counts: DataFrame, block_pairs: DataFrame
) -> DataFrame:
    """Replicate each set to one tile per slice of every block paired with its own."""
    block_pairs = (
        materialize(block_pairs)
        .join(slice_counts, "block")
        .join(slice_counts.toDF("other", "other_slices"), "other")
    )
    replicated = lookup_join(members, block_pairs, "block", "inner")
    replicated = replicated.withColumn(
        "other_slice", explode(sequence(lit(0), col("other_slices") - 1))
    )
    own_slice = struct("block", pmod(xxhash64("set"), col("slices")).alias("slice"))
    other_slice = struct(col("other").alias("block"), col("other_slice").alias("slice"))
    tile = struct(
        least(own_slice, other_slice).alias("probing"),
        greatest(own_slice, other_slice).alias("indexed"),
    ).alias("tile")
    side_flags = (own_slice <= other_slice).alias("probing"), (
        own_slice >= other_slice
    ).alias("indexed")
    return replicated.select(tile, "set", "size", "copies", "shingles", *side_flags)
