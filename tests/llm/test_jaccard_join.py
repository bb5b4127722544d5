import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from facetloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from facetloom.llm.set_skipping import SkippingIndex, JaccardThreshold, join_tile
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows, create_df


def find_neighbors(sets: list[set], threshold: float) -> list[list[int]]:
    numer, denom = Fraction(str(threshold)).as_integer_ratio()
    return [
        [
            j
            for j, right in enumerate(sets)
            if i != j
            and left
            and denom * len(left & right) >= numer * len(left | right)
        ]
        for i, left in enumerate(sets)
    ]


def find_connected_component(neighbors: list[list[int]], start: int) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbor for node in frontier for neighbor in neighbors[node]
        } - visited
    return visited


def brute_force_clusters(rows, shingle_words: int, threshold: float) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    sets = [get_shingles(text) for _, text in rows]
    neighbors = find_neighbors(sets, threshold)
    ids = [doc_id for doc_id, _ in rows]
    component_ids = (
        min(
            {ids[node] for node in find_connected_component(neighbors, row)} - {None},
            default=None,
        )
        for row in range(len(ids))
    )
    return list(zip(ids, map(len, sets), component_ids, map(len, neighbors)))


def generate_similar_texts(rng: random.Random) -> list[str]:
    """Generate variants of one text, a chain of edits, and shared-prefix, low-vocabulary and unrelated texts."""
    base = generate_text(rng, 150)
    prefix = generate_text(rng, 60)
    chain = [generate_text(rng, 90)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(70)]
    shared_prefix = [
        f"{prefix} {generate_text(rng, rng.randrange(16))}" for _ in range(50)
    ]
    low_vocab = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    return (
        variants
        + chain
        + shared_prefix
        + low_vocab
        + [generate_text(rng, rng.randrange(100)) for _ in range(40)]
    )


@pytest.mark.parametrize("seed", range(12))
def test_join_tile_finds_exact_edges_between_probe_and_index_sides(seed):
    rng = random.Random(seed)
    threshold = rng.choice([0.5, 0.7, 0.85])
    is_bipartite = seed % 2
    shared_shingles = [
        sorted(rng.sample(range(14), rng.randint(6, 14))) for _ in range(80)
    ]
    sets = [
        {*shingles, *((row, extra) for extra in range(rng.randrange(2)))}
        for row, shingles in enumerate(shared_shingles)
    ]
    probing = [not is_bipartite or row < 40 for row in range(80)]
    indexed = [not is_bipartite or row >= 40 for row in range(80)]
    copies = [rng.randint(1, 3) for _ in sets]
    columns = {
        "set": range(80),
        "size": list(map(len, sets)),
        "copies": copies,
        "shingles": shared_shingles,
    }
    result = join_tile(
        pa.table(columns | {"probing": probing, "indexed": indexed}),
        JaccardThreshold.of(threshold),
    )

    neighbors = [
        [
            other
            for other in adjacent
            if not is_bipartite or probing[row] != probing[other]
        ]
        for row, adjacent in enumerate(find_neighbors(sets, threshold))
    ]
    links, groups = (
        dict(zip(result["set"].to_pylist(), result[name].to_pylist()))
        for name in ("links", "group")
    )
    assert links == {
        row: sum(copies[other] for other in adjacent)
        for row, adjacent in enumerate(neighbors)
        if adjacent
    }
    for row, group in groups.items():
        assert {
            other for other in groups if groups[other] == group
        } == find_connected_component(neighbors, row)


def test_positional_filter_skips_index_entries():
    # Both prefixes contain element 0: at position 0 in the first set, and after two unique elements in the second.
    elements = np.array([*range(10), *range(8)])
    index = SkippingIndex(
        elements, np.array([10, 8]), np.array([10, 10]), JaccardThreshold.of(0.8)
    )
    assert index.candidates(np.arange(10), 10).tolist() == [0]


def test_similar_sets_reuse_overlap_counts(monkeypatch):
    candidate_counts = []
    original_overlaps = SkippingIndex.overlaps
    monkeypatch.setattr(
        SkippingIndex,
        "overlaps",
        lambda *args: candidate_counts.append(len(args[2])) or original_overlaps(*args),
    )
    shingles = [
        [element for element in range(100) if element != row] for row in range(50)
    ]
    columns = {
        "set": range(50),
        "size": [99] * 50,
        "copies": [1] * 50,
        "shingles": shingles,
    }
    result = join_tile(
        pa.table(columns | {"probing": [True] * 50, "indexed": [True] * 50}),
        JaccardThreshold.of(0.9),
    )
    assert result["links"].to_pylist() == [49] * 50
    assert sum(candidate_counts) == 50


@pytest.mark.parametrize(
    ("words", "similarity", "tile"),
    [(4, 0.85, 1 << 17), (5, 0.8, 2000), (3, 0.6, 3000)],
)
def test_components_and_edge_counts_match_brute_force(
    spark, rng, words, similarity, tile
):
    long_text = generate_text(rng, 30_000)
    boundary_words = [str(i) for i in range(23)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two",
        long_text,
        apply_random_edits(rng, long_text, 9),
    ]
    edge_cases += [" ".join(boundary_words), " ".join(boundary_words[:20])]
    rows = list(enumerate(generate_similar_texts(rng) + edge_cases))
    rows += [
        rows[0],
        (None, rows[1][1]),
        (None, "a text of its own"),
        (2, "another text under a known id"),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "set", "size", "row"
    )
    components_df = jaccard_components(
        documents_df.repartition(3),
        shingle_words=words,
        similarity=similarity,
        tile_shingles=tile,
    )
    assert_same_rows(components_df, brute_force_clusters(rows, words, similarity))


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, rng):
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 200)
    rows = [
        (5, text_a),
        (3, apply_random_edits(rng, text_a, 1)),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_b + " more"),
    ]
    rows += [(8, None), (9, ""), (None, "alone")]
    documents_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows),
        "text_key",
        "component",
        "row",
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "row"),
        [(doc_id, "row") for doc_id in (3, 7, 8, 9, None)],
    )


def test_empty_input_returns_no_components(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
