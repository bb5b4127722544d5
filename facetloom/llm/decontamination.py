"""Finding and dropping documents that contain an item of an evaluation benchmark.

Every window of a document that is about as long as some item gets a SimHash fingerprint. A multi-index
over the items' fingerprints yields all windows within a Hamming radius of one, and the exact weighted
similarity of their word shingles decides. Documents are searched where they lie; no text is shuffled.

Case and ASCII punctuation are ignored. A verbatim copy is always found. An edited one is found if one of
its fingerprints stays within the radius, which is very likely at the default similarity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from facetloom.llm.arrays import bounds_of, owners, ranges
from facetloom.llm.columns import text_or_empty
from facetloom.llm.simhash import (
    MAX_WEIGHT,
    MAX_WIDTH,
    HammingIndex,
    window_fingerprints,
)
from facetloom.llm.words import Words, over_texts, plain_words
from facetloom.operators.relational import union_all
from facetloom.sources.workspace import materialize

_LEAKS = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"
_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)

# What an item takes in a task's memory: its index entries, and its shingles for every byte of its text.
_BYTES_PER_ITEM, _BYTES_PER_TEXT_BYTE = 7000, 40
_ITEM_BUCKETS = 1 << 16


@dataclass(frozen=True)
class LeakSettings:
    """What counts as a leak, and how much of the benchmark a task holds at a time.

    ``radius`` is the number of bits, of 64, in which a candidate's fingerprint may differ from the item's.
    A benchmark whose index would exceed ``shard_bytes`` is searched in shards, with one scan for each.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 11
    shard_bytes: int = 128 << 20


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """For every document and every item in it, the passage that is most like the item.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    the passage's ``first_word`` (from 0) and ``n_words``, and its ``similarity``. Of equally similar
    passages the first is given. Null ids are passed on, a repeated document is reported again, and a
    repeated item counts once. Null and empty texts, and items shorter than a shingle, match nothing.
    Texts of any length are searched to their end. If either table is empty, so is the result.
    """
    return union_all(
        documents.select("doc_id", inline(leaks))
        for leaks in _searches(benchmark, settings)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with all their columns. Each is judged by its text alone."""
    for shard, leaks in enumerate(_searches(benchmark, settings)):
        documents = (materialize(documents) if shard else documents).where(
            F.size(leaks) == 0
        )
    return documents


def _searches(benchmark: DataFrame, settings: LeakSettings) -> Iterator[Column]:
    """For each shard of the benchmark, an expression for the leaks of its items."""
    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    items = items.distinct().withColumn(
        "bucket", pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    )
    need = octet_length("text").cast("bigint") * _BYTES_PER_TEXT_BYTE + _BYTES_PER_ITEM
    buckets = items.groupBy("bucket").agg(F.sum(need).alias("need"))
    before = F.sum("need").over(Window.orderBy("bucket")) - col("need")
    shards = buckets.select(
        "bucket", floor(before / settings.shard_bytes).alias("shard")
    )
    items = materialize(items.join(shards, "bucket"))
    for shard in items.agg(collect_set("shard")).first()[0] or [0]:
        table = items.where(col("shard") == shard).toArrow()
        finder = _LeakFinder(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), settings
        )
        yield over_texts(finder.leaks, _LEAKS)


def _window_width(item_words: int) -> int:
    """Round a length down by at most a fifth, so that items of similar length share their windows."""
    width = 1
    while (wider := width + 1 + width // 4) <= min(item_words, MAX_WIDTH):
        width = wider
    return width


def _vote_weights(words: Words) -> np.ndarray:
    """Short words are the frequent ones, and at full weight they would make all windows look alike."""
    return np.minimum(words.lengths, MAX_WEIGHT)


def shingle_weights(words: list[bytes], shingle_words: int) -> Counter:
    """Weigh each shingle by its length times its occurrences, so that a run of function words counts for less."""
    weights = Counter()
    for shingle in map(
        b" ".join, zip(*(words[skip:] for skip in range(shingle_words)))
    ):
        weights[shingle] += len(shingle)
    return weights


def weighted_similarity(one: Counter, other: Counter) -> float:
    """The share of their weight that two bags of shingles have in common: the weighted Dice coefficient."""
    return 2 * (one & other).total() / (one.total() + other.total())


class _LeakFinder:
    """Searches texts for the items of one shard. Only the items travel; each task builds the index."""

    def __init__(
        self, item_ids: list[int | None], item_texts: pa.Array, settings: LeakSettings
    ):
        self._item_ids = item_ids
        self._item_texts = item_texts
        self._settings = settings
        self._item_shingles: dict[int, Counter] = {}

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        found = [[] for _ in range(len(texts))]
        for (text, item), distances in self._candidates(words).items():
            passages = []
            for _, start in sorted(
                (distance, start) for start, distance in distances.items()
            ):
                passages.append(self._compare(words, text, item, start))
                if passages[-1]["similarity"] == 1:
                    break
            best = max(
                passages,
                key=lambda passage: (passage["similarity"], -passage["first_word"]),
            )
            if best["similarity"] >= self._settings.similarity:
                found[text].append(best)
        return pa.array(found, pa.list_(_LEAK))

    @cached_property
    def _items(self) -> Words:
        return plain_words(self._item_texts)

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """By width, an index of each item's first, middle and last window, and their items and offsets."""
        items = self._items
        hashes = items.hashes()
        weights = _vote_weights(items)
        fingerprints = defaultdict(list)
        places = defaultdict(list)
        for item in np.flatnonzero(
            items.counts >= self._settings.shingle_words
        ).tolist():
            width = _window_width(items.counts[item])
            slack = int(items.counts[item]) - width
            for offset in {0, slack // 2, slack}:
                window = slice(
                    items.bounds[item] + offset, items.bounds[item] + offset + width
                )
                _, _, fingerprint = next(
                    window_fingerprints(hashes[window], weights[window], [width])
                )
                fingerprints[width].append(fingerprint)
                places[width].append((item, offset))
        radius = self._settings.radius
        return {
            width: (
                HammingIndex(np.concatenate(fingerprints[width]), radius),
                places[width],
            )
            for width in places
        }

    def _candidates(self, words: Words) -> dict[tuple[int, int], dict[int, int]]:
        """For pairs of a text and an item, the words at which the item may start, each with its least distance."""
        candidates = defaultdict(dict)
        if not self._indexes:
            return candidates
        # Short texts are filled up with weightless words, so that most of an item still makes a window.
        room = np.where(
            words.counts < max(self._indexes), words.counts * 3 // 2, words.counts
        )
        bounds, text_at = bounds_of(room), owners(room)
        hashes = np.zeros(bounds[-1], np.uint64)
        weights = np.zeros(bounds[-1], np.int16)
        filled = ranges(bounds[:-1], words.counts)
        hashes[filled], weights[filled] = words.hashes(), _vote_weights(words)

        for width, first, fingerprints in window_fingerprints(
            hashes, weights, list(self._indexes)
        ):
            index, places = self._indexes[width]
            for query, entry, distance in index.neighbours(fingerprints):
                window = first + query
                text, (item, offset) = int(text_at[window]), places[entry]
                if window + width <= bounds[text + 1]:
                    starts = candidates[text, item]
                    start = window - int(bounds[text]) - offset
                    starts[start] = min(distance, starts.get(start, distance))
        return candidates

    def _compare(self, words: Words, text: int, item: int, start: int) -> dict:
        """Hold an item against as many words of a text, as far as the text has them."""
        size = self._settings.shingle_words
        if item not in self._item_shingles:
            self._item_shingles[item] = shingle_weights(
                self._items.spelled(*self._items.bounds[item : item + 2]), size
            )
        first = max(start, 0)
        stop = min(start + self._items.counts[item], words.counts[text])
        passage = words.spelled(words.bounds[text] + first, words.bounds[text] + stop)
        similarity = weighted_similarity(
            shingle_weights(passage, size), self._item_shingles[item]
        )
        return {
            "item_id": self._item_ids[item],
            "first_word": first,
            "n_words": len(passage),
            "similarity": similarity,
        }
