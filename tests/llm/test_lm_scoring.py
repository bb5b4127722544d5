import math
from collections import Counter

import pytest

from facetloom.llm.lm_scoring import fit_text_model, score_texts
from tests.llm.support import (
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_lattice import TINY_VOCABULARY, probability, enumerate_segmentations
from tests.support.data import as_tuples, create_df


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("frequent_words", [0, 20, 100_000])
def test_base_score_is_exact_regardless_of_frequent_word_limit(
    spark, rng, frequent_words
):
    train_texts = [generate_text(rng, 50) for _ in range(30)] + [None, "É é"]
    rows = [
        *enumerate([None, "", "KA\tlo É unseen", generate_text(rng, 100_000)]),
        (None, "ka"),
        (9, "lo"),
        (9, "lo"),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "score", "word", "number"
    )
    model = fit_text_model(
        create_documents_df(spark, train_texts), TINY_VOCABULARY, iterations=0
    )
    scored_df = score_texts(documents_df, model, frequent_words=frequent_words)

    train_counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    actual_rows = sorted(
        as_tuples(
            scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "number")
        ),
        key=str,
    )
    for actual, (doc_id, text) in zip(actual_rows, sorted(rows, key=str), strict=True):
        token_counts = [train_counts[token] for token in tokens(text)]
        base_score = pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        assert actual == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            base_score,
            "number",
        )


def test_unadapted_score_sums_vocabulary_probabilities_over_all_segmentations(spark):
    model = fit_text_model(create_documents_df(spark, []), TINY_VOCABULARY)
    (row,) = score_texts(create_documents_df(spark, ["AAB  bab"]), model).collect()
    continue_prob = 1 - model.end_probability
    total = sum(
        probability(pieces) * continue_prob ** len(pieces)
        for pieces in enumerate_segmentations(b" aab bab")
    )
    assert row.score == pytest.approx(math.log10(total * model.end_probability))
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert score_texts(create_documents_df(spark, []), model).count() == 0


def test_adaptation_favours_in_domain_held_out_text(spark, rng, vocabulary):
    train_df = create_documents_df(spark, [generate_text(rng, 200) for _ in range(100)])
    held_out_df = create_documents_df(
        spark, [generate_text(rng, 200), generate_text(rng, 200, "bb")]
    )
    models = (
        fit_text_model(train_df, vocabulary, iterations=iterations)
        for iterations in (0, 2)
    )
    before, after = (
        dict(as_tuples(score_texts(held_out_df, model).select("doc_id", "score")))
        for model in models
    )
    assert after[0] > 0.6 * before[0] and after[1] < before[1]
