"""Helpers for generating synthetic test corpora and loading them into Spark and DuckDB."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from facetloom.llm.tables import SCHEMAS
from tests.support.data import create_arrow_table, create_df

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su", "ta", "ri", "wa", "ho", "yu", "ze", "pa"),
    "bb": (
        "brü",
        "schä",
        "ond",
        "erg",
        "ulf",
        "eix",
        "ört",
        "ach",
        "ing",
        "qui",
        "gra",
        "elb",
    ),
}


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions."""
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[position : position + num_removed] = words(rng, num_added, "bb")
    return " ".join(tokens)


def create_documents_df(spark, texts):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(df, *names: str):
    """Add the given columns and one with a dotted name, each holding its own name, plus a map column."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*names, "row.text")),
        "map(1, 2) AS lookup",
    )


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
