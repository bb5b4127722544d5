"""URL allowlist and blocklist filtering with Bloom filter cascades.

A URL's candidate keys combine its host suffixes and path prefixes, limited to the label counts and path
lengths found in the rules. One cascade, built over the keys of all pages, identifies the keys that match a
rule with no false positives. A second, built over the rules, identifies the block rules. Pages are then
classified map-side, without a join or a shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from facetloom.llm.arrays import to_list_array
from facetloom.llm.bloom_cascade import build_cascade, key_digest
from facetloom.llm.columns import ascii_lower, text_or_empty
from facetloom.sources.workspace import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    shard_rules: int = 10_000_000,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest rule wins; ties prefer the longer host, then block.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A cascade uses about three bytes per rule. Lists larger than ``shard_rules`` are applied one shard at a time.

    A URL that is null or has no ``://`` gets an empty host and path; long URLs are never truncated. All rows,
    including duplicates, are classified and keep their columns, but the four output columns overwrite any with
    the same name. A null rule path is treated as empty, and rules without a host or a valid verdict are ignored.
    Either input may be empty.
    """
    url = text_or_empty("url")
    classified = pages.drop(*_OUTPUT_COLUMNS).select(
        struct("*").alias("row"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        lit(None)
        .cast("struct<length: int, labels: int, rule: string, blocks: boolean>")
        .alias("best"),
    )
    rules = _prepare_rules(rules)
    num_shards = math.ceil(rules.count() / shard_rules)
    for shard in range(num_shards):
        rules_in_shard = rules.where(pmod(xxhash64("digest"), lit(num_shards)) == shard)
        classified = _update_best_rule(
            materialize(classified) if shard else classified, rules_in_shard
        )
    verdict = (
        when(col("best").isNull(), default)
        .when(col("best.blocks"), "block")
        .otherwise("allow")
    )
    return classified.select(
        "row.*",
        "host",
        "path",
        col("best.rule").alias("rule"),
        verdict.alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = text_or_empty("path")
    can_match = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return materialize(
        rules.where(can_match & col("verdict").isin("allow", "block")).select(
            key_digest(concat(host, path)).alias("digest"),
            size(split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            (col("verdict") == "block").alias("blocks"),
        )
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys for the host label counts and path lengths that occur in ``rules``."""
    all_label_counts, all_path_lengths = (
        lit(values).cast("array<int>")
        for values in rules.agg(*map(collect_set, ("labels", "path_length"))).first()
    )
    label_counts = F.filter(
        all_label_counts, lambda count: count <= size(split("host", r"\."))
    )
    path_lengths = F.filter(all_path_lengths, lambda length: length <= F.length("path"))

    def build_key(count: Column, length: Column) -> Column:
        rule = concat(
            call_function("substring_index", col("host"), lit("."), -count),
            left("path", length),
        )
        return struct(
            F.length(rule).alias("length"), count.alias("labels"), rule.alias("rule")
        )

    return flatten(
        transform(
            label_counts,
            lambda n: transform(path_lengths, lambda length: build_key(n, length)),
        )
    )


def _update_best_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's ``best`` rule if ``rules`` contains a higher-priority match."""
    with_keys = pages.withColumn("keys", _candidate_rule_keys(rules))
    digests = transform("keys", lambda key: key_digest(key["rule"]))
    rule_cascade = build_cascade(
        rules.select("digest"), with_keys.select(explode(digests).alias("digest"))
    )
    block_cascade = build_cascade(
        rules.where("blocks").select("digest"), rules.select("digest")
    )

    def lookup_block_flags(keys: pa.Array) -> pa.Array:
        """Return whether each key matches a block rule, or null if it matches no rule."""
        flat_keys = keys.flatten()
        flags = pa.array(
            block_cascade.contains(flat_keys), mask=~rule_cascade.contains(flat_keys)
        )
        return to_list_array(flags, np.asarray(keys.value_lengths()))

    flagged = with_keys.withColumn(
        "blocks", arrow_udf(lookup_block_flags, "array<boolean>")(digests)
    )
    matches = zip_with(
        "keys",
        "blocks",
        lambda key, flag: when(flag.isNotNull(), key.withField("blocks", flag)),
    )
    return flagged.withColumn("best", greatest("best", array_max(matches))).select(
        *pages.columns
    )
