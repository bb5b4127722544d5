import random

import pytest

from facetloom.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.data import as_tuples, create_df

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, 40, language))
        for language in ["aa"] * 60 + ["bb"] * 15
    ]
    return fit_languages(
        create_df(spark, LABELLED_SCHEMA, [*rows, (None, "no label"), ("cc", None)]),
        vocabulary,
    )


def test_classifies_short_held_out_texts(spark, rng, model):
    rows = [
        (language, generate_text(rng, 3, language)) for language in ("aa", "bb") * 100
    ]
    assert model.languages == ("aa", "bb")
    predictions_df = identify_languages(create_df(spark, LABELLED_SCHEMA, rows), model)
    assert predictions_df.where("lang = lang_pred AND score > 0.9").count() == 200


def test_handles_edge_case_rows(spark, rng, model):
    mostly_bb_text = (
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 200_000, 'bb')}"
    )
    texts = [None, "", "12 … 😀", "KALOMI!!", "KALOMI!!", mostly_bb_text]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "found", "row"
    )
    predictions_df = identify_languages(documents_df, model).select(
        "doc_id", "lang_pred", "score", "found"
    )
    assert [
        (lang, round(score), passthrough)
        for _, lang, score, passthrough in sorted(as_tuples(predictions_df))
    ] == [
        (lang, int(lang != "und"), "found")
        for lang in ("und", "und", "und", "aa", "aa", "bb")
    ]
    filtered_df = filter_by_language_score(documents_df, model)
    assert sorted(as_tuples(filtered_df.select("doc_id", "score"))) == [
        (3, "score"),
        (4, "score"),
        (5, "score"),
    ]


def test_tie_predicts_first_language_and_is_filtered_as_low_confidence(
    spark, vocabulary
):
    tied_model = fit_languages(
        create_df(spark, LABELLED_SCHEMA, [("yy", "same"), ("xx", "same")]),
        vocabulary,
        iterations=1,
    )
    assert as_tuples(
        identify_languages(create_documents_df(spark, ["same"]), tied_model)
    ) == [(0, "same", "xx", 0.5)]
    assert (
        filter_by_language_score(
            create_documents_df(spark, ["same"]), tied_model
        ).count()
        == 0
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, vocabulary, model
):
    empty_model = fit_languages(create_df(spark, LABELLED_SCHEMA, []), vocabulary)
    assert as_tuples(
        identify_languages(create_documents_df(spark, ["text"]), empty_model)
    ) == [(0, "text", "und", 0.0)]
    assert as_tuples(
        filter_by_language_score(
            create_documents_df(spark, ["text", "1", None]), empty_model
        )
    ) == [(0, "text")]
    assert identify_languages(create_documents_df(spark, []), model).count() == 0


def test_fit_rejects_too_many_languages(spark, vocabulary):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(
            create_df(spark, LABELLED_SCHEMA, [(label, "text") for label in "abc"]),
            vocabulary,
            max_languages=2,
        )
