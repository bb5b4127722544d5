import numpy as np
import pytest

from facetloom.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    shingle_weights,
    weighted_similarity,
)
from facetloom.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.data import as_tuples, create_df


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def compute_max_similarity(text: str, item: str) -> float:
    """Return the maximum similarity between the item and any sliding window of the text, by brute force."""
    words = text.encode().split()
    item_words = item.encode().split()
    windows = (
        words[max(start, 0) : start + len(item_words)]
        for start in range(1 - len(item_words), len(words))
    )
    return max(
        weighted_similarity(shingle_weights(window, 5), shingle_weights(item_words, 5))
        for window in windows
    )


def test_window_fingerprints_match_weighted_majority_vote():
    rng = np.random.default_rng(1)
    features = rng.integers(2**64, size=9000, dtype=np.uint64)
    weights = rng.integers(9, size=9000)
    votes = (
        np.unpackbits(features.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    ) * weights[:, None]
    actual = {
        (width, first_window + offset): fingerprint
        for width, first_window, fingerprints in window_fingerprints(
            features, weights, [5, 40]
        )
        for offset, fingerprint in enumerate(fingerprints)
    }
    assert actual == {
        (width, start): np.packbits(votes[start : start + width].sum(axis=0) > 0).view(
            np.uint64
        )[0]
        for width in (5, 40)
        for start in range(9001 - width)
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=60, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((3000, 64)) < (radius + 1) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 3000) ^ flip_masks
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    within_radius = np.nonzero(distances <= radius)
    assert HammingIndex(fingerprints, radius).neighbours(queries) == set(
        zip(*within_radius, distances[within_radius])
    )


def test_similarity_weights_shingles_by_length_and_frequency():
    left = shingle_weights(b"a b a b".split(), 2)
    right = shingle_weights(b"a b long".split(), 2)
    assert weighted_similarity(left, right) == 2 * 3 / (9 + 9)


def test_finds_all_verbatim_items_and_edited_items_with_high_recall(spark, rng):
    items = [generate_text(rng, length) for length in range(5, 125)]
    passages = items + [apply_random_edits(rng, item, 1) for item in items]
    texts = [
        f"{generate_text(rng, rng.randrange(20))} {passage} {generate_text(rng, rng.randrange(20))}"
        for passage in passages
    ]
    clean_texts = [generate_text(rng, 300) for _ in range(50)]
    leaks = find_leaks(
        create_documents_df(spark, texts + clean_texts),
        create_benchmark_df(spark, enumerate(items)),
    ).collect()

    max_similarities = {
        (doc, doc % 120): compute_max_similarity(text, items[doc % 120])
        for doc, text in enumerate(texts)
    }
    actual = {(leak.doc_id, leak.item_id): leak.similarity for leak in leaks}
    assert all(actual[item, item] == 1 for item in range(120))
    assert all(
        0.8 <= similarity <= max_similarities[pair]
        for pair, similarity in actual.items()
    )
    near_matches = [
        pair for pair, similarity in max_similarities.items() if 0.8 <= similarity < 1
    ]
    assert sum(pair in actual for pair in near_matches) >= 0.95 * len(near_matches) > 60


@pytest.mark.parametrize("settings", [LeakSettings(), LeakSettings(shard_bytes=20_000)])
def test_handles_edge_case_rows_regardless_of_benchmark_sharding(spark, rng, settings):
    item = generate_text(rng, 39)
    null_id_item = generate_text(rng, 20)
    benchmark_df = create_benchmark_df(
        spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "ka lo")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "ka lo"),
        (None, f"{item} ka {item}"),
        (4, "!! ".join(null_id_item.upper().split())),
        (4, "!! ".join(null_id_item.upper().split())),
        (5, f"{generate_text(rng, 200_000)} {item}"),
        (6, item.rpartition(" ")[0]),
        (7, " ".join(item.split()[:20])),
        (8, " ".join(item.split()[20:])),
    ]
    leaks_df = find_leaks(
        create_df(spark, "doc_id bigint, text string", rows).coalesce(1),
        benchmark_df,
        settings,
    )
    assert sorted(as_tuples(leaks_df.drop("similarity")), key=str) == [
        (4, None, 0, 20),
        (4, None, 0, 20),
        (5, 1, 200_000, 39),
        (6, 1, 0, 38),
        (None, 1, 0, 39),
    ]


def test_drop_contaminated_filters_by_text_and_preserves_columns(spark, rng):
    items = [(item_id, generate_text(rng, 30)) for item_id in range(3)]
    rows = [
        (1, items[0][1]),
        (1, "clean"),
        (None, items[2][1]),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "item_id", "similarity"
    )
    clean_df = drop_contaminated(
        documents_df,
        create_benchmark_df(spark, items),
        LeakSettings(shard_bytes=20_000),
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(as_tuples(clean_df.select("doc_id", "text")), key=str) == [
        rows[1],
        *rows[4:],
        rows[3],
    ]


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, "a b c d e")]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a b c d e"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
