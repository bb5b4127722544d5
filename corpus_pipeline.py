"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output and the directory containing the corpus tables.
Its output is written as Parquet to the cluster's shared directory, where the next stage reads it.

Every stage preserves all input columns, regardless of their names, and returns empty output for empty input.
See the operator docstrings for the handling of nulls, ties, duplicate rows and very long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetloom.llm.decontamination import drop_contaminated
from facetloom.llm.exact_dedup import drop_exact_duplicates
from facetloom.llm.jaccard_join import drop_near_duplicates
from facetloom.llm.language_id import fit_languages, filter_by_language_score
from facetloom.llm.lattice import Vocabulary
from facetloom.llm.mixing import assign_cyclic_weights, mix_sources
from facetloom.llm.tables import read_corpus_table
from facetloom.sources.inputs import table_path
from facetloom.sources.workspace import Workspace, temporary_scratch


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the ``lang`` labels and drop texts that are null, have no letters or no confident match."""
    return filter_by_language_score(docs, fit_languages(docs, Vocabulary.load()))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest id. Null is treated as an empty string."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3. Each document appears up to three times, numbered by ``copy``."""
    return mix_sources(docs, assign_cyclic_weights(docs), budget=1.0, max_copies=3)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the mix, writing one table per stage to ``output``."""
    workspace = Workspace(spark, output)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with temporary_scratch(spark):
            docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs
