"""Identity resolution jobs that find duplicate and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetloom.operators import identity
from facetloom.operators.similarity import HASHES_PER_BAND
from facetloom.sources.inputs import read_for_parsing


def duplicate_profile_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.8,
    recall: float = 0.995,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find pairs of likely duplicate profiles by name and address similarity.

    Each matching pair with non-identical text is found with a probability of at least ``recall``.
    A recall of 1 finds all pairs, at a cost that is superlinear in the number of profiles.
    """
    profiles = read_for_parsing(spark, data_dir, "user_profile")
    return identity.find_duplicate_pairs(profiles, threshold, recall, hashes_per_band)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked by shared emails or phones, so that one opt-out can apply to the whole cluster."""
    profiles = read_for_parsing(spark, data_dir, "user_profile")
    return identity.cluster_accounts(
        profiles, read_for_parsing(spark, data_dir, "user_privacy")
    )


def kyc_failure_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's graph distance to an account that failed KYC, via shared emails or phones."""
    profiles = read_for_parsing(spark, data_dir, "user_profile")
    return identity.compute_distances_to_failed_kyc(
        profiles, read_for_parsing(spark, data_dir, "user_compliance")
    )
