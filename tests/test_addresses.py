"""Tests for reading address files and matching addresses against them. All addresses are synthetic."""

from __future__ import annotations

import json

import pytest

from facetloom.operators.zipcodes import ZipcodeEnricher
from facetloom.plans import addresses
from facetloom.sources.geojson import read_feature_collections, read_feature_lines
from tests.support.data import as_tuples, assert_same_rows, create_df, write_tables
from tests.support.records import feature, session_settings

ADDRESS_REGISTER = [
    feature("3", "Larch Road", "95101"),
    feature("93", "Larch Road", "95102"),
    feature("12A", "Quill Street", "95103"),
    feature("7", "Quill Street", "70001", city="East San Jose"),
    feature("5", "Moor Lane", "70002", city="Velmora", region="ZQ"),
]


def write_address_tables(data_dir, *raw_addresses: str | None) -> str:
    return write_tables(
        data_dir,
        user_profile=[
            (user_id, json.dumps({"address": address}), None)
            for user_id, address in enumerate(raw_addresses)
        ],
        address_lines=list(enumerate(ADDRESS_REGISTER)),
        address_collections=[(1, f'{{"features": [{",".join(ADDRESS_REGISTER)}]}}')],
    )


def test_addresses_are_parsed_and_standardised(spark, tmp_path):
    cases = {
        "93 Larch Road, San Jose, CA": (
            "93",
            "Larch Road",
            None,
            "San Jose",
            "CA",
            "house",
        ),
        " 93  larch rd. san jose ca 95102": (
            "93",
            "Larch Road",
            None,
            "San Jose",
            "CA",
            "house",
        ),
        "12a Qiull St, Apt 4b, San Jose, CA": (
            "12A",
            "Quill Street",
            "4B",
            "San Jose",
            "CA",
            "house",
        ),
        "c/o Bo, 7 Quill Street #2, East San Jose": (
            "7",
            "Quill Street",
            "2",
            "East San Jose",
            "CA",
            "house",
        ),
        "500 Moor Ln, Velmora, ZQ": (
            "500",
            "Moor Lane",
            None,
            "Velmora",
            "ZQ",
            "street",
        ),
        "1 unheard ave, velmora, zq": (
            "1",
            "Unheard Avenue",
            None,
            "Velmora",
            "ZQ",
            "city",
        ),
        "8 far way, elsewhere, xy": (
            "8",
            "Far Way",
            None,
            "Elsewhere",
            "XY",
            "nothing",
        ),
        ",,": (None, None, None, None, None, "nothing"),
        None: (None, None, None, None, None, "nothing"),
    }
    parsed_df = addresses.address_standardisation(
        spark, write_address_tables(tmp_path, *cases)
    ).drop("user_id", "lookup_key")
    assert_same_rows(
        parsed_df, [(address, *expected) for address, expected in cases.items()]
    )


def test_postcode_lookup_falls_back_to_standardised_address(spark, tmp_path):
    data_dir = write_address_tables(
        tmp_path,
        "3 Larch Road, San Jose, CA",
        "93 Larhc Rd San Jose",
        "4 Larch Road, San Jose, CA",
    )
    expected = [
        (0, "95101", "written"),
        (1, "95102", "standardised"),
        (2, "UNKNOWN", None),
    ]
    assert_same_rows(addresses.standardised_postcode_lookup(spark, data_dir), expected)


def test_rule_disagreements_report_gained_lost_and_changed_zipcodes(spark, tmp_path):
    data_dir = write_address_tables(
        tmp_path,
        "93 Larch Road, San Jose, CA",
        "5 Moor Lane, Velmora, ZQ",
        "13 Larch Road, San Jose, CA",
        "193 Larch Road, c/o 12A  Quill Street, San Jose",
    )
    expected = [
        (1, None, None, "70002", "gained"),
        (2, "3 larch road", "95101", None, "lost"),
        (3, "93 larch road", "95102", "95103", "changed"),
    ]
    assert_same_rows(addresses.zipcode_rule_disagreements(spark, data_dir), expected)


def test_document_exceeding_variant_size_limit_is_fully_loaded(spark, tmp_path):
    padding = f', "note": "{"x" * 10_000}"}}'
    features = ",".join(
        feature(str(number), "Larch Road", "95101")[:-1] + padding
        for number in range(15_500)
    )
    assert len(features) > 155_000_000
    data_dir = write_tables(
        tmp_path,
        address_collections=[(1, f'{{"features": [null, "text", {features}]}}')],
    )
    positions_df = addresses.address_collection_load(spark, data_dir).select(
        "feature_position"
    )
    assert_same_rows(positions_df, zip(range(3, 15_503)))


def test_most_sample_addresses_match_register(spark, data_root):
    parsed_df = addresses.address_standardisation(spark, str(data_root / "sf0.01"))
    counts = dict(parsed_df.groupBy("matched").count().collect())
    assert counts["house"] + counts["street"] >= 0.8 * sum(counts.values())


def test_substring_matching_is_exact_for_any_address_length(spark):
    long_text = " ".join(f"stop{number}" for number in range(400))
    long_key = f"1 {long_text} san jose {long_text}"
    lines = [
        *ADDRESS_REGISTER,
        feature("1", long_key[2:], "95199"),
        feature("2", "Old San Jose Road", "95198"),
    ]
    cases = {
        f"{long_text} 93 Larch Road, San Jose": "95102",
        f"flat {long_key}.": "95199",
        f"{long_text[-200:]} San Jose, {long_text[:200]}": "95199",
        "399 San Jose st": "95199",
        "ld San Jose R": "95198",
        "3 Larch Road, Velmora": None,
    }
    enricher = ZipcodeEnricher(
        create_df(spark, "address_lines", enumerate(lines)), unknown=None
    )
    matched_df = enricher.match(
        create_df(spark, "address string", [(address,) for address in cases])
    )
    assert dict(as_tuples(matched_df.select("address", "zipcode"))) == cases


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [feature(str(number), "Larch Road", "95101") for number in range(300)]
    (tmp_path / "register.geojson").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        rows = sorted(
            as_tuples(read_feature_lines(spark, str(tmp_path / "register.geojson")))
        )
    assert [text for _, text in rows] == lines
    assert len({line_number for line_number, _ in rows}) == len(lines)


def test_collections_are_numbered_by_filename_and_line_reader_rejects_multiple_files(
    spark, tmp_path
):
    documents = {
        name: f'{{\n"name": "{name}",\n"features": []\n}}'
        for name in ("north", "east", "south")
    }
    for name, text in documents.items():
        (tmp_path / f"{name}.geojson").write_text(text)
    expected = enumerate((documents[name] for name in sorted(documents)), 1)
    assert_same_rows(read_feature_collections(spark, str(tmp_path)), expected)
    with pytest.raises(ValueError, match="several"):
        read_feature_lines(spark, str(tmp_path))
