"""Format conversations for training, with a loss mask and round-trip validation against the template grammar.

Each turn is rendered, parsed back and compared with its source. On a mismatch, escaping is increased until
the two are identical. This prevents content from injecting extra turns and leaves safe content unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from facetloom.llm.chat_grammar import ChatTemplate, Turn
from facetloom.llm.columns import null_safe_join, text_or_empty
from facetloom.sources.workspace import materialize

_SPAN = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(_SPAN),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BYTES_PER_TURN = 64
_CHARS_PER_BATCH = 1 << 22


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` into each conversation's ``formatted`` text.

    ``loss_spans`` holds the start and stop code point offsets of the texts from ``loss_roles``. A conversation
    of up to ``part_bytes`` yields one row with ``whole`` set to true. A larger one is distributed across tasks
    and split at turn boundaries; concatenating its rows in ``part`` order gives the full text. A single turn
    is never split, regardless of length.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input gives an empty result.
    """
    text_cols = (
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    turns_df = turns_df.select(col("conv_id").cast("bigint"), "turn", *text_cols)
    conv_bytes = F.sum(octet_length("role") + octet_length("text") + _BYTES_PER_TURN)
    oversized_convs_df = materialize(
        turns_df.groupBy("conv_id")
        .agg(conv_bytes.alias("bytes"))
        .where(col("bytes") > part_bytes)
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _format_parts(_rows(batches), template, loss_roles, part_bytes),
            _PARTS_SCHEMA,
        )

    sort_cols = ["conv_id", col("turn").asc_nulls_last(), "role"]
    small_df = null_safe_join(
        turns_df, oversized_convs_df, ["conv_id"], "left_anti"
    ).repartition("conv_id")
    # Spark collects a sample of the range partition keys, so include only a prefix of each text.
    large_df = null_safe_join(
        turns_df, oversized_convs_df, ["conv_id"], "left_semi"
    ).repartitionByRange(*sort_cols, col("text")[1:32])
    whole_df, split_df = (
        df.sortWithinPartitions(*sort_cols, "text") for df in (small_df, large_df)
    )
    whole_df, split_df = (
        df.mapInArrow(format_partition, from_arrow_schema(_PARTS_SCHEMA))
        for df in (whole_df, split_df)
    )
    whole_df = whole_df.withColumns({"part": lit(0), "whole": lit(True)})
    return whole_df.unionByName(split_df.withColumn("whole", lit(False)))


def summarize_formatted_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and summarize each conversation for validation against its source.

    ``turns_sha256`` hashes the role and text of all ``n_turns``, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. The parts of a conversation must be hashed
    in order, so a single task streams through them one at a time.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (
                _digest_conversation(conv_id, parts, template)
                for conv_id, parts in conversations
            ),
            _DIGESTS_SCHEMA,
        )

    split_df = (
        chats_df.where(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        chats_df.where("whole")
        .unionByName(split_df)
        .mapInArrow(summarize_partition, from_arrow_schema(_DIGESTS_SCHEMA))
    )


def _format_parts(
    rows: Iterable[dict],
    template: ChatTemplate,
    loss_roles: Collection[str],
    part_bytes: int,
) -> Iterator[dict]:
    first_part = TaskContext.get().partitionId() << 32
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        turns = (Turn(row["role"], row["text"]) for row in conv_rows)
        for part, chunk in enumerate(_chunk_turns(turns, part_bytes), first_part):
            formatted, parsed = template.format(chunk)
            spans = [
                {"start": start, "stop": stop}
                for turn, start, stop in parsed
                if turn.role in loss_roles
            ]
            yield {
                "conv_id": conv_id,
                "part": part,
                "formatted": formatted,
                "loss_spans": spans,
            }


def _chunk_turns(turns: Iterable[Turn], target_size: int) -> Iterator[list[Turn]]:
    chunk, size = [], 0
    for turn in turns:
        if size > target_size:
            yield chunk
            chunk, size = [], 0
        chunk.append(turn)
        size += len(turn.role) + len(turn.text) + _BYTES_PER_TURN
    yield chunk


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for (role, text), _, _ in template.parse(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["stop"]]
            )
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row.values() if isinstance(value, str))
        if size > _CHARS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
