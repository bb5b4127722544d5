"""Tests that operators match naive implementations and distribute work under data skew."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    last,
    least,
    spark_partition_id,
    when,
)

from facetloom.operators import bursts, changelog, graph
from facetloom.operators.relational import cache_partitioned, lookup_join
from facetloom.operators.similarity import find_similar_sets, tiled_join
from facetloom.operators.text_joins import (
    LONG_TEXT_THRESHOLD,
    SubstringIndex,
    edit_distance_join,
)
from facetloom.operators.timeline import (
    Timeline,
    lead,
    max_before,
    last_non_null,
    lag,
    running_count,
)
from facetloom.sources.topics import FileTopic
from facetloom.sources.workspace import materialize
from facetloom.streaming.service import Service
from tests.support.brute_force.addresses import edit_distance
from tests.support.data import HOUR, MINUTE, as_tuples, assert_same_rows, create_df
from tests.support.plans import get_executed_operators, get_operator_metrics
from tests.support.records import make_change_record, session_settings


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic cluster-scale query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "24"}):
        yield


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = [
        row[-1] for row in as_tuples(df.withColumn("task", spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def create_skewed_df(spark, num_rows: int):
    """Create a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 499)
    value = when(F.hash("id") % 3 == 0, F.hash("id") % 50)
    return spark.range(num_rows).select(key.alias("key"), "id", value.alias("value"))


def words(
    rng: random.Random, count: int, min_length: int, max_length: int
) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("ab é𠮷", k=rng.randint(min_length, max_length)))
            for _ in range(count)
        }
    )


def test_timeline_matches_native_window_without_partition_skew(spark, as_on_a_cluster):
    df = create_skewed_df(spark, 12_000)
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.lag(value).over(window),
        F.lead(value).over(window),
        last(value, True).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        count_if(value > 0).over(window),
    )
    timeline = Timeline.of(df, ["key"], ["id"]).add(
        before=lag(value),
        after=lead(value),
        known=last_non_null(value),
        highest=max_before(value),
        number=running_count(value > 0),
    )
    assert_same_rows(timeline.rows(), as_tuples(expected_df))
    assert (
        get_max_partition_fraction(timeline.rows())
        < 0.2
        < 0.5
        <= get_max_partition_fraction(expected_df)
    )


def test_lookup_join_supports_aqe_skew_handling(spark, as_on_a_cluster, capsys):
    df = create_skewed_df(spark, 50_000)
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_skew_thresholds):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 50_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_with_prepartitioned_table_shuffles_only_batch(
    spark, as_on_a_cluster, capsys
):
    cached_df = cache_partitioned(spark.range(1000).toDF("key"), "key", above_rows=0)
    create_skewed_df(spark, 100).join(cached_df, "key").explain()
    cached_df.unpersist()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_hot_key_is_deduplicated_in_jvm_before_shuffle(workspace, as_on_a_cluster):
    write_no = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("write_no")
    topic = FileTopic(workspace.spark, workspace.path("writes"), "write_no bigint")
    topic.deliver(workspace.spark.range(30_000, numPartitions=4).select(write_no))

    class DedupService(Service):
        def write(self, df, batch):
            deduplicated_df = self.without_repeats(df, ["write_no"], batch)
            self.kept, self.plan = len(
                deduplicated_df.collect()
            ), get_executed_operators(deduplicated_df)

    service = DedupService(workspace)
    service.catch_up(topic)
    assert service.kept == 20_001
    assert (
        max(get_operator_metrics(service.plan, "Exchange", "shuffleRecordsWritten"))
        <= 20_004
    )
    assert not any(
        "Arrow" in node.nodeName() or "Python" in node.nodeName()
        for node in service.plan
    )


def test_chained_timelines_run_each_window_once_without_broadcast(
    spark, as_on_a_cluster
):
    timeline = Timeline.of(create_skewed_df(spark, 2000), ["key"], ["id"]).add(
        known=last_non_null(col("value"))
    )
    df = timeline.add(before=lag(col("known"))).rows()
    assert len(df.collect()) == 2000
    operator_names = [node.nodeName() for node in get_executed_operators(df)]
    # One window runs over the rows, and one over the per-slice aggregates.
    assert (
        operator_names.count("Window") == 2
        and "BroadcastExchange" not in operator_names
    )


def test_compaction_shuffles_one_payload_per_key_and_task(spark, as_on_a_cluster):
    changes_df = create_df(
        spark,
        "facet_changes",
        [make_change_record(offset, 7, "privacy", {}) for offset in range(500)],
    ).coalesce(2)
    compacted_df = changelog.compact(changes_df)
    assert [(row.log_offset, row.records) for row in compacted_df.collect()] == [
        (499, 500)
    ]
    payload_nodes = [
        node
        for node in get_executed_operators(compacted_df)
        if "payload" in node.schema().simpleString()
    ]
    assert get_operator_metrics(payload_nodes, "Exchange", "shuffleRecordsWritten") == [
        2
    ]


def test_only_bursts_near_new_changes_are_reopened(spark):
    schema = "user_id bigint, burst_start timestamp, burst_end timestamp"
    stored_bursts_df = create_df(
        spark,
        schema,
        [
            (user_id, hour * HOUR, hour * HOUR + MINUTE)
            for user_id in (7, 8)
            for hour in range(500)
        ],
    )
    new_bursts_df = create_df(
        spark, schema, [(7, 300 * HOUR + 6 * MINUTE, 301 * HOUR - 5 * MINUTE)]
    )
    affected_df = bursts.find_affected_bursts(
        stored_bursts_df, new_bursts_df, 300
    ).select("user_id", "burst_start")
    assert_same_rows(affected_df, [(7, 300 * HOUR), (7, 301 * HOUR)])


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, as_on_a_cluster):
    left_df = create_skewed_df(spark, 400).select("key", col("id").alias("one"))
    right_df = left_df.withColumnRenamed("one", "other")
    joined_df = tiled_join(left_df, right_df, "key", tile=20)
    assert_same_rows(joined_df, as_tuples(left_df.join(right_df, "key")))
    assert get_max_partition_fraction(joined_df) < 0.2


def find_actual_and_expected_pairs(
    spark, sets: list[set], threshold: float, **options
) -> tuple[list, list]:
    """Return the pairs found by the similarity join and those found by brute-force comparison."""
    df = create_df(
        spark,
        "id int, tokens array<string>",
        [(set_id, sorted(tokens)) for set_id, tokens in enumerate(sets)],
    )
    pairs_df = find_similar_sets(df, threshold, **options)
    ordered_pairs_df = pairs_df.select(
        least("id_a", "id_b"), greatest("id_a", "id_b"), "similarity"
    )
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return sorted(as_tuples(ordered_pairs_df)), [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    sets = [set(rng.sample("abcdefghijklmn", rng.randint(1, 11))) for _ in range(150)]
    actual, expected = find_actual_and_expected_pairs(spark, sets, threshold)
    assert actual == expected


def test_minhash_maintains_recall_at_similarity_threshold(spark):
    rng = random.Random(3)
    vocabulary = [str(number) for number in range(300)]
    unions = [rng.sample(vocabulary, 50) for _ in range(400)]
    sets = [set(subset) for union in unions for subset in (union[:45], union[5:])]
    actual, expected = find_actual_and_expected_pairs(spark, sets, 0.8, recall=0.99)
    assert len(expected) == 400 and set(actual) <= set(expected)
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected)


def test_substring_index_finds_all_matches(spark):
    rng = random.Random(4)
    patterns = words(rng, 150, 3, 6)
    texts = words(rng, 80, 0, 40)
    index = SubstringIndex(create_df(spark, "needle string", zip(patterns)))
    matches_df = index.find_in(
        create_df(spark, "text string, copy string", zip(texts, texts)), "text"
    ).select("copy", "needle")
    assert_same_rows(
        matches_df.distinct(),
        [(text, pattern) for text in texts for pattern in patterns if pattern in text],
    )


@pytest.mark.parametrize("limit", [0, 2])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(5)
    long_text = "".join(rng.choices("abcdefgh", k=300))
    queries = [
        *words(rng, 60, 0, 7),
        long_text[1:150] + "x" + long_text[150:],
        long_text[3:],
    ]
    references = [*words(rng, 60, 1, 7), long_text]
    for length in range(LONG_TEXT_THRESHOLD - 4, LONG_TEXT_THRESHOLD + 5):
        queries += [
            long_text[:length],
            f"yy{long_text[:length]}",
            f"{long_text[:5]}{long_text[6:20]}{long_text[21:length]}",
        ]
        references += [long_text[:length], f"x{long_text[:length]}"]
    input_dfs = (
        create_df(spark, f"{name} string", zip(texts))
        for name, texts in (("typed", queries), ("known", references))
    )
    scored_pairs = (
        (query, reference, edit_distance(query, reference))
        for query in queries
        for reference in references
    )
    matches_df = edit_distance_join(*input_dfs, [], limit).select(
        "typed", "known", "distance"
    )
    assert_same_rows(matches_df, [pair for pair in scored_pairs if pair[2] <= limit])


@pytest.fixture
def chain_and_crowd(spark):
    """Return group memberships for a chain (nodes 0-59), a clique (nodes 100-2099) and an isolated node (5000)."""
    chain = [(node + step, f"link {node}") for node in range(59) for step in (0, 1)]
    clique = [(node, "crowd") for node in range(100, 2100)]
    return create_df(
        spark, "node bigint, group string", [*chain, *clique, (5000, "alone")]
    )


def test_finds_connected_components_in_long_chains_and_large_cliques(chain_and_crowd):
    components_df = graph.find_connected_components(chain_and_crowd)
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(sizes_df, [(0, 60), (100, 2000)])


def test_finds_nearest_source_in_chains_and_cliques(spark, chain_and_crowd):
    chain_sources = range(3, 60, 8)
    sources_df = create_df(spark, "node bigint", zip([*chain_sources, 150, 170, 5000]))
    expected = [
        (node, *min((abs(node - source), source) for source in chain_sources))
        for node in range(60)
    ]
    expected += [
        (node, 0, node) if node in (150, 170, 5000) else (node, 1, 150)
        for node in (*range(100, 2100), 5000)
    ]
    assert_same_rows(graph.find_nearest_sources(chain_and_crowd, sources_df), expected)


def test_nearest_source_search_converges_quickly_on_grid_with_long_chain(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    # Nodes 0-24 form a 5x5 grid that graph contraction cannot eliminate; a chain is attached at the far corner (node 24).
    edges = [(node, node + 1) for node in range(24) if node % 5 < 4] + [
        (node, node + 5) for node in range(20)
    ]
    edges += [(node, node + 1) for node in range(24, 1000)]
    memberships_df = create_df(
        spark,
        "node bigint, group string",
        [(node, str(edge)) for edge in edges for node in edge],
    )
    nearest_df = graph.find_nearest_sources(
        memberships_df, create_df(spark, "node bigint", [(0,)])
    )
    assert_same_rows(
        nearest_df,
        [
            (node, sum(divmod(node, 5)) if node < 25 else node - 16, 0)
            for node in range(1001)
        ],
    )
    assert len(materialized_dfs) < 120
