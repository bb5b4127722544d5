"""Identity resolution: link accounts by shared email or phone, or by fuzzy matching on name and address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    when,
)

from facetloom.functions.facets import (
    display_name,
    has_refused_consent,
    typed_field,
    typed_columns,
)
from facetloom.functions.text import normalize_text, has_text, ngrams, word_sequence
from facetloom.operators import graph
from facetloom.operators.relational import with_columns_once, lookup_join
from facetloom.operators.similarity import (
    HASHES_PER_BAND,
    find_similar_sets,
    tiled_join,
)
from facetloom.operators.views import parse_facets
from facetloom.sources.workspace import materialize

_MIN_PHONE_DIGITS = 7


def build_contact_memberships(profiles: DataFrame) -> DataFrame:
    """Return one row per user (``node``) and valid, normalized email or phone number (``group``).

    Emails contain an '@' and phone numbers contain only digits, so the two cannot collide.
    """
    email = normalize_text("email")
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        when(regexp_count(email, lit("@")) == 1, email),
        when(length(phone) >= _MIN_PHONE_DIGITS, phone),
    )
    return (
        parse_facets(profiles, ["profile"])
        .select(col("user_id").alias("node"), *typed_columns("email", "phone"))
        .select("node", explode(valid_contacts).alias("group"))
        .where(col("group").isNotNull())
    )


def cluster_accounts(profiles: DataFrame, privacy: DataFrame) -> DataFrame:
    """Cluster accounts transitively by shared contacts, and flag clusters where any account refused consent."""
    labels = graph.find_connected_components(
        materialize(build_contact_memberships(profiles))
    ).withColumnRenamed("node", "user_id")
    refusals = parse_facets(privacy, ["privacy"]).select(
        "user_id", has_refused_consent().alias("refused")
    )
    users = materialize(
        profiles.select("user_id")
        .join(labels, "user_id", "left")
        .join(refusals, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    cluster_stats = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        (count_if("refused") > 0).alias("cluster_refused"),
    )
    return lookup_join(users, cluster_stats, "component").drop("component", "refused")


def compute_distances_to_failed_kyc(
    profiles: DataFrame, compliance: DataFrame
) -> DataFrame:
    """Return users who failed KYC or are connected to one by contacts, with the hops to the nearest failed user."""
    failed_kyc = parse_facets(compliance, ["compliance"]).where(
        typed_field("kyc_status") == "failed"
    )
    sources = (
        failed_kyc.select("user_id").join(profiles, "user_id", "left_semi").toDF("node")
    )
    nearest = graph.find_nearest_sources(
        materialize(build_contact_memberships(profiles)), sources
    )
    return nearest.select(
        col("node").alias("user_id"), "hops", col("source").alias("failed_user_id")
    )


def find_duplicate_pairs(
    profiles: DataFrame,
    threshold: float,
    recall: float = 1.0,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find pairs of users whose name and address have a trigram similarity of at least ``threshold``.

    Identical texts always match; for ``recall`` see ``find_similar_sets``. Similarity is computed once per
    pair of distinct texts. Users are joined back at the end with a tiled join, so the cost of a heavily
    duplicated text is bounded by the pairs it produces.
    """
    users = materialize(_build_profile_texts(profiles))
    texts = users.groupBy("text").agg(
        F.min("user_id").alias("id"), count("*").alias("holders")
    )
    texts = materialize(texts.withColumn("tokens", array_distinct(ngrams("text", 3))))
    user_text_ids = materialize(users.join(texts, "text").select("user_id", "id"))
    exact_matches = texts.where(col("holders") > 1).select(
        col("id").alias("id_a"), col("id").alias("id_b"), lit(1.0).alias("similarity")
    )
    text_pairs = find_similar_sets(
        texts, threshold, recall, hashes_per_band
    ).unionByName(exact_matches)
    pairs_with_left_user = materialize(
        text_pairs.join(user_text_ids.toDF("one", "id_a"), "id_a")
    )
    user_pairs = tiled_join(
        pairs_with_left_user, user_text_ids.toDF("other", "id_b"), "id_b"
    )
    return user_pairs.where(
        (col("id_a") != col("id_b")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("user_a"),
        greatest("one", "other").alias("user_b"),
        "similarity",
    )


def _build_profile_texts(profiles: DataFrame) -> DataFrame:
    """Concatenate name and address into a normalized ``text`` column for users who have both."""
    parsed = with_columns_once(
        parse_facets(profiles, ["profile"]),
        name=display_name(),
        address=typed_field("address"),
    )
    complete_profiles = parsed.where(has_text(col("name")) & has_text(col("address")))
    texts = with_columns_once(
        complete_profiles, text=word_sequence(concat_ws(" ", "name", "address"))
    )
    return texts.where(length("text") >= 3).select("user_id", "text")
