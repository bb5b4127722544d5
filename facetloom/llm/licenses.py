"""License notice detection by diagonal voting, using only built-in Spark expressions.

Every word n-gram in a document is hashed and joined to its occurrences in the templates. Each hit votes
for a diagonal: its position in the document minus its position in the template. A verbatim notice puts
all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent
one. Nearby diagonals are merged into a span, which is verified by its edit distance from the template.

The corpus is read once, and only the hits and one small row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    exists,
    flatten,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    rpad,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from facetloom.llm.columns import ascii_lower, broadcast_if_small, text_or_empty
from facetloom.llm.license_templates import BASE_PHRASES, NOTICES, Template
from facetloom.operators.relational import with_columns_once
from facetloom.sources.workspace import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = ["doc_id", "text_key", "n_words"]
# Spans are compared as strings with one character per word. This is the placeholder for words not in the template.
_OTHER_WORD = "?"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    *,
    gram_words: int = 3,
    max_drift: int = 4,
    similarity: float = 0.8,
) -> DataFrame:
    """Return every document's ``doc_id``, ``n_words`` and the ``spans`` that match a template, sorted by position.

    A span has its zero-based ``first_word``, its length ``n_words``, the ``template`` index in ``templates``,
    its ``label``, and its ``similarity``: one minus the ratio of word edit distance to template length. Every exact
    match is a span with similarity 1, even if matches overlap. A fuzzy match is dropped if it overlaps a
    higher-scoring span with a different label. Up to ``max_drift`` consecutive words may be inserted or deleted.

    Words are ASCII-lowercased runs of digits, letters and non-ASCII characters. A template needs at least
    ``gram_words`` words. Null and empty texts have no words and no spans; long texts are never truncated.
    Rows are deduplicated on ``doc_id`` and ``text``, a null id is treated like any other id, and other columns
    are ignored. Empty input gives an empty result.
    """
    templates_df = _build_templates_df(documents.sparkSession, templates, gram_words)
    hits = _find_ngram_matches(documents, templates_df, gram_words, max_drift)
    diagonals = hits.groupBy(*_DOCUMENT_COLUMNS, "template", "n_grams", "diagonal").agg(
        collect_set("hit").alias("votes")
    )
    candidates = _merge_nearby_diagonals(diagonals, max_drift).join(
        templates_df, "template", "left"
    )
    verified = with_columns_once(
        candidates, span=when(col("template").isNotNull(), _verified_span(gram_words))
    )
    accepted_spans = collect_list(
        when(col("span.similarity") >= similarity, col("span"))
    )
    document_spans = verified.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(accepted_spans).alias("spans")
    )
    return document_spans.select(
        "doc_id", "n_words", _keep_best_spans(col("spans")).alias("spans")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD), 0)


def _explode_ngrams(df: DataFrame, gram_words: int) -> DataFrame:
    """Return one row per word, with its position and the hash of the n-gram it starts. Rows without words are kept."""
    exploded = df.select("*", posexplode_outer("words").alias("position", "word"))
    next_words = (
        get("words", col("position") + offset) for offset in range(1, gram_words)
    )
    return exploded.withColumn("gram", xxhash64("word", *next_words))


def _build_templates_df(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    labels, texts = (
        lit([template[field] for template in templates]).cast("array<string>")
        for field in range(2)
    )
    exploded = spark.range(1).select(posexplode(texts).alias("template", "text"))
    label = get(labels, "template").alias("label")
    templates_df = materialize(
        exploded.select("template", label, _tokenize(col("text")).alias("words"))
    )
    if short := templates_df.where(size("words") < gram_words).first():
        raise ValueError(
            f"A template for {short.label} has fewer than {gram_words} words."
        )
    return templates_df


def _find_ngram_matches(
    documents: DataFrame, templates_df: DataFrame, gram_words: int, max_drift: int
) -> DataFrame:
    """Return the n-grams that match a template, plus each document's first position so no document is dropped.

    Each hit includes its words and the next ``max_drift``, so spans can be verified without rereading the text.
    """
    n_grams = size("words") - gram_words + 1
    template_grams = _explode_ngrams(templates_df, gram_words).where(
        col("position") < n_grams
    )
    ngram_index = template_grams.select(
        "gram", "template", col("position").alias("offset"), n_grams.alias("n_grams")
    )

    text = text_or_empty()
    tokenized = documents.select(
        "doc_id", xxhash64(text).alias("text_key"), _tokenize(text).alias("words")
    )
    joined = _explode_ngrams(tokenized, gram_words).join(
        broadcast_if_small(ngram_index), "gram", "left"
    )
    is_hit = col("template").isNotNull()
    position = coalesce("position", lit(0))
    hit = struct(
        position.alias("position"),
        F.slice("words", position + 1, gram_words + max_drift).alias("words"),
    )
    return joined.where(is_hit | (position == 0)).select(
        "doc_id",
        "text_key",
        size("words").cast("bigint").alias("n_words"),
        "template",
        "n_grams",
        (position - col("offset")).alias("diagonal"),
        when(is_hit, hit).alias("hit"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of diagonals at most ``max_drift`` apart. A diagonal matching a whole template is not merged."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    is_partial = size("votes") < col("n_grams")
    continues_run = (
        (col("template") == lag("template").over(window))
        & (col("diagonal") - lag("diagonal").over(window) <= max_drift)
        & is_partial
        & lag(is_partial).over(window)
    )
    flagged = diagonals.withColumn("opens", when(continues_run, 0).otherwise(1))
    runs = flagged.withColumn("run", F.sum("opens").over(window)).groupBy(
        *_DOCUMENT_COLUMNS, "template", "run"
    )
    return runs.agg(sort_array(flatten(collect_list("votes"))).alias("votes"))


def _verified_span(gram_words: int) -> Column:
    """Reconstruct a span from its votes and score it by edit distance from the template's ``words``."""
    votes = col("votes")
    template_words = col("words")

    def encode_words(words: Column) -> Column:
        return array_join(
            transform(
                words,
                lambda word: _position_symbol(array_position(template_words, word)),
            ),
            "",
        )

    def encode_until_next_vote(vote: Column, index: Column) -> Column:
        length = coalesce(
            get(votes, index + 1)["position"] - vote["position"], lit(gram_words)
        )
        return rpad(encode_words(vote["words"]), length, lit(_OTHER_WORD))

    edit_distance = levenshtein(
        array_join(transform(votes, encode_until_next_vote), ""),
        encode_words(template_words),
    )
    first = get(votes, 0)["position"]
    last = get(votes, size(votes) - 1)["position"]
    return struct(
        first.cast("bigint").alias("first_word"),
        (last - first + gram_words).cast("bigint").alias("n_words"),
        "template",
        "label",
        ((size(template_words) - edit_distance) / size(template_words)).alias(
            "similarity"
        ),
    )


def _position_symbol(position: Column) -> Column:
    """Map a one-based template position to a unique supplementary-plane character, and 0 to ``_OTHER_WORD``."""
    character = decode(unhex(lpad(F.hex(position + 0xFFFF), 8, "0")), "UTF-32")
    return when(position > 0, character).otherwise(_OTHER_WORD)


def _keep_best_spans(spans: Column) -> Column:
    """Drop fuzzy matches that overlap a higher-scoring span with a different label.

    Notices of related licenses differ by only a word or two, so a passage is attributed to the closest match.
    """

    def supersedes(other: Column, span: Column) -> Column:
        start = greatest(other["first_word"], span["first_word"])
        stop = least(
            other["first_word"] + other["n_words"], span["first_word"] + span["n_words"]
        )
        return (
            (other["similarity"] > span["similarity"])
            & (other["label"] != span["label"])
            & (start < stop)
        )

    def should_keep(span: Column) -> Column:
        return (span["similarity"] == 1) | ~exists(
            spans, lambda other: supersedes(other, span)
        )

    return F.filter(spans, should_keep)
