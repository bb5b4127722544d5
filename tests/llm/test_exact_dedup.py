import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import input_file_name, shiftleft, xxhash64

from facetloom.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.support import (
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.data import as_tuples, assert_same_rows, create_df

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "Same"),
    (4, "same"),
    (5, "same "),
    (None, "same"),
    (None, "no id"),
    (6, "repeated"),
    (6, "repeated"),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT + "a"),
    (10, "\u00e9"),
    (11, "e\u0301"),
]


def weak_key(text):
    """Return a 2-bit hash to force key collisions."""
    return shiftleft(xxhash64(text), 62)


def brute_force_dedup(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("key_of", [xxhash64, weak_key])
def test_duplicates_are_byte_exact_despite_hash_collisions(spark, rng, key_of):
    rows = EDGE_CASE_ROWS + [
        (100 + i, rng.choice(["hot", "hot", generate_text(rng, 1)])) for i in range(600)
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "key", "kept"
    ).repartition(5)
    assert_same_rows(
        exact_duplicates(documents_df, key_of=key_of), brute_force_dedup(rows)
    )


def test_hash_directory_doubles_until_no_bucket_overflows(spark, rng, tmp_path):
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(400)]
    index = build_index(
        create_documents_df(spark, texts + ["hot"] * 300),
        str(tmp_path),
        bucket_bytes=2000,
    )
    directory = spark.read.parquet(str(tmp_path / "directory")).collect()
    assert sorted(row.slot for row in directory) == list(range(2**index.depth))
    assert len({row.local_depth for row in directory}) > 1
    for (_, local_depth), num_slots in Counter(
        (row.bucket, row.local_depth) for row in directory
    ).items():
        assert num_slots == 2 ** (index.depth - local_depth)

    bucket_by_slot = {row.slot: row.bucket for row in directory}
    bucket_sizes = Counter()
    entries = (
        spark.read.parquet(str(tmp_path / "buckets"))
        .withColumn("file", input_file_name())
        .collect()
    )
    for entry in entries:
        assert entry.bucket == bucket_by_slot[entry.key % 2**64 >> 64 - index.depth]
        bucket_sizes[entry.bucket] += len(entry.text)
    assert max(bucket_sizes.values()) <= 2000
    assert len({(entry.bucket, entry.file) for entry in entries}) == len(bucket_sizes)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "", "a"),
        (2, None, "b"),
        (3, "tie", "c"),
        (3, "tie", "d"),
        (4, "copy", "e"),
        (4, "copy", "e"),
    ]
    documents_df = create_df(spark, "doc_id bigint, text string, source string", rows)
    documents_df = with_conflicting_columns(
        documents_df, "key", "keeper", "bucket", "group_size", "row"
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert sorted(
        as_tuples(deduped_df.select("doc_id", "text", "source", "keeper"))
    ) == [
        (2, None, "b", "keeper"),
        (3, "tie", "d", "keeper"),
        (4, "copy", "e", "keeper"),
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert exact_duplicates(create_documents_df(spark, [])).count() == 0
