import pytest

from facetloom.llm.license_templates import Template
from facetloom.llm.licenses import scan_licenses
from tests.llm.support import (
    get_physical_plan,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.data import create_df

MIT_LICENSE_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)


def collect_spans(scanned_df) -> dict:
    return {
        row.doc_id: [
            (span.label, span.first_word, span.n_words, round(span.similarity, 2))
            for span in row.spans
        ]
        for row in scanned_df.collect()
    }


def test_finds_all_verbatim_matches_including_overlaps(spark, rng):
    templates = [
        Template("x", "a b a"),
        Template("y", "a a a a"),
        Template("z", "b a b b a b"),
    ]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    for doc_id, spans in collect_spans(
        scan_licenses(create_documents_df(spark, texts), templates)
    ).items():
        words = texts[doc_id].split()
        assert [
            (label, start) for label, start, _, similarity in spans if similarity == 1
        ] == [
            (label, start)
            for start in range(len(words))
            for label, template_text in templates
            if words[start : start + len(template_text.split())]
            == template_text.split()
        ]


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    texts = [
        f"Notice: {MIT_LICENSE_TEXT}",
        MIT_LICENSE_TEXT.replace("any person", "any natural or legal person"),
        MIT_LICENSE_TEXT.replace("free of charge, ", "").replace(
            "associated", "related"
        ),
        MIT_LICENSE_TEXT.replace(
            "copy of this software and", "print of this program and"
        ),
        "Permission is hereby granted to nobody, whatever they may do with the software without restriction",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ]
    assert collect_spans(scan_licenses(create_documents_df(spark, texts))) == {
        0: [("mit", 1, 29, 1.0)],
        1: [("mit", 0, 32, round(26 / 29, 2))],
        2: [("mit", 0, 26, round(25 / 29, 2))],
        3: [("mit", 0, 29, round(27 / 29, 2))],
        4: [],
        5: [("gpl-3", 0, 14, 1.0)],
    }


def test_handles_edge_case_rows(spark, rng):
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "CC_BY-NC"),
        (4, "cc by nc"),
        (4, "cc by nc"),
        (5, "cc by ncé"),
    ]
    rows.append((6, f"{generate_text(rng, 100_000)} under the MIT License"))
    documents_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows),
        "words",
        "position",
        "spans",
    )
    scanned_rows = scan_licenses(documents_df).collect()
    assert sorted(
        (
            (row.doc_id, row.n_words, [span.first_word for span in row.spans])
            for row in scanned_rows
        ),
        key=str,
    ) == [
        (1, 0, []),
        (2, 0, []),
        (3, 0, []),
        (4, 3, [0]),
        (5, 3, []),
        (6, 100_004, [100_000]),
        (None, 3, [0]),
    ]


def test_empty_documents_or_templates_return_no_matches(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    assert collect_spans(
        scan_licenses(create_documents_df(spark, ["cc by nc"]), [])
    ) == {0: []}


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(create_documents_df(spark, []), [Template("short", "CC0")])


def test_scan_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(scan_licenses(create_documents_df(spark, ["cc by nc"])))
    assert "Python" not in plan and "Arrow" not in plan
