"""Resample whole documents so that sources match their target weights.

A source's target sets the expected number of copies of each of its documents, e.g. 1.4. The integer part
is always included, and the fractional part is rounded with the pivotal method (Deville and Tillé, 1998):
expected word count is randomly transferred between two documents until one has an inclusion probability
of 0 or 1. This preserves each document's marginal probability and the source's total word count.

The pairings form a reduction tree. Each node resolves all but one of its documents and passes that one to
its parent, so a source of any size is rounded in small, independent steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from facetloom.llm.columns import null_safe_join, text_or_empty
from facetloom.operators.relational import union_all
from facetloom.sources.workspace import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ["doc_id", "row_key"]


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last.

    Source cardinality can be high (e.g. one per web host), so row numbers are computed per range partition.
    Only the partition counts are shuffled to a single task.
    """
    order = col("source").asc_nulls_last()
    sources = materialize(documents.select("source").distinct())
    partitioned = materialize(
        sources.repartitionByRange(order).withColumn("range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("start"))
    )
    index = (
        col("start") + row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    )
    weights = lit([float(weight) for weight in cycle])
    return partitioned.join(partition_offsets, "range").select(
        "source", weights[index % len(cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Reads ``doc_id, source, text`` from ``documents`` and ``source, weight`` from ``weights``; other columns
    are ignored. A total of ``budget`` times the corpus word count is allocated to sources by weight. Each
    source is capped at ``max_copies`` times its own word count, and the excess is redistributed to the others.
    Returns one row per input row with ``doc_id``, a ``row_key`` that distinguishes rows sharing an ID,
    ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``.

    Each source deviates from its target by at most half of one document. The result depends on ``seed``, but
    not on row order or partitioning. Each tree node processes about ``fan_in`` documents.

    Null sources and IDs are treated as regular values. Sources without a positive weight get no copies; if a
    source has multiple weights, the maximum is used. Null or blank texts have size 0 and get no copies. Long
    texts are never split. Rows with the same ID, source and text are rounded together, as one document of
    their combined size. Empty input produces an empty result.
    """
    size = regexp_count(text_or_empty(), lit(_WORD)).cast("bigint")
    rows = materialize(
        documents.select("doc_id", _row_key(), "source", size.alias("size"))
    )
    sources = _with_targets(rows, weights, budget, max_copies)

    sampling_units = (
        rows.where(col("size") > 0)
        .groupBy(*_DOCUMENT_KEY, "source")
        .agg(F.sum("size").alias("size"))
    )
    sampling_rate = col("target") / col("source_size")
    leaves = null_safe_join(sampling_units, sources, ["source"]).select(
        *sampling_units.columns,
        pmod(xxhash64("row_key", lit(seed)), ceil(col("n_rows") / fan_in)).alias(
            "node"
        ),
        floor(sampling_rate).alias("copies"),
        (sampling_rate - floor(sampling_rate)).alias("chance"),
    )
    max_source_rows = sources.agg(F.max("n_rows")).first()[0] or 1
    rounded = _round_in_tree(leaves, math.ceil(max_source_rows / fan_in), fan_in, seed)

    plan = null_safe_join(
        null_safe_join(rows, rounded, _DOCUMENT_KEY, "left"), sources, ["source"]
    )
    return plan.select(
        *rows.columns,
        "source_size",
        "target",
        coalesce("copies", lit(0)).alias("copies"),
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Build the mix by replicating each row according to ``plan_mix``, which receives ``options``.

    All input columns are preserved. Adds a zero-based ``copy`` index, overwriting any column of that name.
    """
    plan = plan_mix(documents, weights, **options)
    selected = materialize(
        plan.where(col("copies") > 0).select(*_DOCUMENT_KEY, "copies").distinct()
    )
    packed = documents.drop("copy").select(
        "doc_id", _row_key(), struct("*").alias("row")
    )
    copy_index = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    return null_safe_join(packed, selected, _DOCUMENT_KEY).select("row.*", copy_index)


def _row_key() -> Column:
    return xxhash64("doc_id", "source", text_or_empty()).alias("row_key")


def _with_targets(
    rows: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute per-source word targets by water-filling, redistributing the excess of capped sources by weight."""
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = null_safe_join(sizes, max_weights, ["source"], "left")
    sources = materialize(weighted.withColumn("weight", greatest("weight", lit(0.0))))

    cap = col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(col("weight") * scale, cap))
        scale = next_scale


def _round_in_tree(
    pending: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each ``chance`` to zero or one extra copy, reducing level by level to each source's root."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    resolved = []
    while num_nodes:
        draw = xxhash64("row_key", lit(seed), lit(len(resolved))) / 2.0**64 + 0.5
        level_input = pending.withColumn("draw", draw)
        level_output = materialize(
            level_input.groupBy("source", "node").applyInArrow(
                _round_node, level_input.schema
            )
        )
        resolved.append(level_output.where(col("chance") == 0))
        pending = level_output.where(col("chance") > 0).withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = math.ceil(num_nodes / fan_in) if num_nodes > 1 else 0
    # The last document at each root cannot be paired, so round it to nearest to minimise deviation from the target.
    copies = col("copies") + (col("chance") >= 0.5).cast("bigint")
    return union_all([*resolved, pending]).select(
        *_DOCUMENT_KEY, copies.alias("copies")
    )


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("row_key")
    probs = pivotal_round(
        *(node[name].to_pylist() for name in ("chance", "size", "draw"))
    )
    copies = [
        count + (prob >= 1) for count, prob in zip(node["copies"].to_pylist(), probs)
    ]
    columns = dict(zip(node.column_names, node.columns))
    return pa.table(
        columns
        | {"copies": copies, "chance": [prob if prob < 1 else 0.0 for prob in probs]}
    )


def pivotal_round(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but one probability to 0 or 1, preserving each expectation and the sum weighted by ``sizes``.

    ``draws`` must be independent uniform samples between 0 and 1.
    """
    rounded = [0.0] * len(probs)
    pivot, pivot_mass = 0, probs[0] * sizes[0]
    for i in range(1, len(probs)):
        total_mass = pivot_mass + probs[i] * sizes[i]
        min_mass = max(0.0, total_mass - sizes[i])
        max_mass = min(total_mass, sizes[pivot])
        pivot_receives = draws[i] * (max_mass - min_mass) < pivot_mass - min_mass
        receiver, donor = (pivot, i) if pivot_receives else (i, pivot)
        if total_mass >= sizes[receiver]:
            rounded[receiver] = 1.0
            pivot = donor
            pivot_mass = total_mass - sizes[receiver]
        else:
            pivot, pivot_mass = receiver, total_mass
    rounded[pivot] = pivot_mass / sizes[pivot]
    return rounded
