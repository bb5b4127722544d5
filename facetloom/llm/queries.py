"""Ready-to-run reports. Each takes a Spark session and a corpus data directory, and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count_distinct,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from facetloom.llm.columns import in_fold, null_safe_join
from facetloom.llm.decontamination import find_leaks
from facetloom.llm.exact_dedup import exact_duplicates
from facetloom.llm.jaccard_join import jaccard_components
from facetloom.llm.language_id import fit_languages, identify_languages
from facetloom.llm.lattice import Vocabulary
from facetloom.llm.license_templates import BASE_PHRASES, NOTICES
from facetloom.llm.licenses import scan_licenses
from facetloom.llm.lm_scoring import fit_text_model, score_texts
from facetloom.llm.mixing import assign_cyclic_weights, plan_mix
from facetloom.llm.tables import read_corpus_table
from facetloom.llm.toxicity import fit_toxicity, score_toxicity, with_labels
from facetloom.llm.url_filter import classify_urls

# The (verdict, host, path) rules applied by ``url_verdicts``.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the start position of the best match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    top_hit = min_by(
        struct("item_id", "similarity", "first_word"),
        struct(-col("similarity"), "item_id"),
    )
    stats = leaks.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"), top_hit.alias("worst")
    )
    return null_safe_join(documents.select("doc_id"), stats, ["doc_id"], "left").select(
        "doc_id",
        col("worst").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.*",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights of 1, 2, 3 and at most three copies per document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents, assign_cyclic_weights(documents), budget=1.0, max_copies=3
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's license labels, both for exact base phrase matches and for all detected notices."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES
    )
    spans = col("spans")
    base_spans = F.filter(
        spans,
        lambda span: (span["template"] < len(BASE_PHRASES)) & (span["similarity"] == 1),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the ID of the canonical document among its exact duplicates."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.85 on four-word shingles) and count each document's matches."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"),
        shingle_words=4,
        similarity=0.85,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching rule in ``URL_RULES``; unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return classify_urls(pages, rules).drop("url")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, vocabulary_file: str | None = None
) -> DataFrame:
    """Score each document for toxicity with a model trained on the labelled documents of an 80% split."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    labelled = with_labels(
        documents.where(~col("held_out")), read_corpus_table(spark, data_dir, "labels")
    )
    model = fit_toxicity(labelled, Vocabulary.load(vocabulary_file))
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, vocabulary_file: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_languages(
        documents.where(~col("held_out")), Vocabulary.load(vocabulary_file)
    )
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, *, vocabulary_file: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under two language models trained on a 90% split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.select("doc_id", in_fold(0, 10).alias("held_out"), "text")
    model = fit_text_model(
        documents.where(~col("held_out")), Vocabulary.load(vocabulary_file)
    )
    scored = score_texts(documents, model).withColumn(
        "train_tokens", lit(model.tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
