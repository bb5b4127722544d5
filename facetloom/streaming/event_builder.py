"""Event builder service: merges four facet topics into one topic of enriched user events."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from facetloom.domain import DEFAULT_DO_NOT_SELL, FACETS, LOG_ORDER, SERVED_CITY
from facetloom.functions import documents as doc
from facetloom.functions.facets import merged_event, record_key, typed_field
from facetloom.operators import changelog, consent
from facetloom.operators.changelog import LOG_POSITION, QUARANTINE
from facetloom.operators.policy_client import Policy
from facetloom.operators.relational import with_columns_once, union_all
from facetloom.operators.zipcodes import ZipcodeEnricher
from facetloom.sources.tables import KeyedTable, open_quarantine_table
from facetloom.sources.topics import Publisher
from facetloom.sources.workspace import Workspace, alongside, run_concurrently
from facetloom.streaming.service import Service, StreamSettings


class EventBuilder(Service):
    """Publishes a merged event whenever a facet changes for a user who has a profile.

    This is a continuously maintained left join of four tables. They share a join key, so it is implemented
    as a single streaming aggregation: partial aggregation before the shuffle limits skew from hot keys,
    and the state store holds one row per user. Each batch emits at most one event per user, or a
    tombstone when a profile from an earlier batch is deleted.

    Addresses in ``city`` are enriched with a zipcode. ``policy`` sets the do-not-sell flag when a privacy record
    becomes current, and the flag is reused until that record is replaced. Without a policy, the default flag applies.
    With ``strict``, an invalid record fails the service instead of being quarantined.
    """

    output_mode = "update"

    def __init__(
        self,
        workspace: Workspace,
        address_lines: DataFrame,
        publisher: Publisher,
        settings: StreamSettings | None = None,
        *,
        city: str = SERVED_CITY,
        policy: Policy | None = None,
        strict: bool = False,
    ):
        super().__init__(workspace, settings)
        self.quarantine = open_quarantine_table(
            self.spark,
            workspace.path("facet_quarantine"),
            "facet string, shard int, log_offset bigint, user_id bigint, payload string",
            LOG_POSITION,
        )
        self._index_addresses = lambda: ZipcodeEnricher(
            address_lines, city
        ).prepare_for_batches()
        self._zipcodes: ZipcodeEnricher | None = None
        self._indexing = Lock()
        self._events = publisher
        self._policy = policy
        self._strict = strict

    def warm_up(self) -> None:
        with self._indexing:
            self._zipcodes = self._zipcodes or self._index_addresses()

    def plan(self, records: DataFrame) -> DataFrame:
        validated_df = changelog.validate_records(records, strict=self._strict)
        is_rejected = col("handling") == QUARANTINE
        # Rejected records bypass the state store. Pre-filtering avoids most document parsing on that branch.
        candidates_df = validated_df.where(
            isnull("user_id") | ~col("is_readable") | (col("facet") == "profile")
        )
        rejected_df = changelog.with_limit_reasons(
            candidates_df.where(is_rejected)
        ).select(*self.quarantine.columns)
        return union_all(
            [_get_changed_users(validated_df.where(~is_rejected)), rejected_df]
        )

    def write(self, df: DataFrame, batch: str) -> None:
        is_rejected = col("reason").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self._publish(
                df.where(~is_rejected).drop(*LOG_POSITION, "payload", "reason"), batch
            ),
            lambda: self.quarantine.merge(df.where(is_rejected), batch),
        )

    def _publish(self, users: DataFrame, batch: str) -> None:
        enrichments = [
            partial(self._enrichment, "zipcode", self._zipcodes.match, users, batch)
        ]
        changed_df = users.where("has_news")
        if self._policy:
            enrichments.append(
                partial(self._enrichment, "flag", self._policy, users, batch)
            )
        else:
            changed_df = changed_df.withColumn("flag", lit(DEFAULT_DO_NOT_SELL))
        for enrichment_df in run_concurrently(self.spark, *enrichments):
            changed_df = changed_df.join(enrichment_df, "user_id", "left")

        profile = doc.set_field_in_text(col("profile"), "zipcode", col("zipcode"))
        enriched_df = consent.with_flags(with_columns_once(changed_df, profile=profile))
        payload = when(col("profile").isNotNull(), merged_event()).alias("payload")
        self._events.publish(
            enriched_df.select(record_key(col("user_id")).alias("msg_key"), payload),
            batch,
        )

    def _enrichment(
        self,
        name: str,
        enrich: Callable[[DataFrame], DataFrame],
        users: DataFrame,
        batch: str,
    ) -> DataFrame:
        """Return each user's zipcode or flag, recomputing the stored value only when its source facet changes."""
        key = ["user_id"]
        schema = f"user_id bigint, {name} string"
        table = KeyedTable(
            self.spark, f"{self.progress}/{name}s", schema, key, clustered_by=key
        )
        needs_refresh = col(f"needs_{name}")
        with alongside(self.spark) as submit:
            unchanged_future = submit(
                lambda: table.read(users.where(~needs_refresh).select(*key))
            )
            if not table.has_merged(batch):
                table.merge(
                    enrich(
                        users.where(needs_refresh).select(
                            "user_id", "address", "msg_ts"
                        )
                    ),
                    batch,
                )
        return table.last_merged().unionByName(unchanged_future.result())


def _get_changed_users(records: DataFrame) -> DataFrame:
    """Return the facets, as JSON strings, of users who need an event published or a flag computed in this batch."""
    # In a streaming query this is the batch timestamp, which is stable across retries.
    batch_ts = unix_micros(current_timestamp())
    # The earliest delivery of a record ranks highest, so a duplicate does not count as a change.
    text_columns = changelog.document_json().alias(
        "json"
    ), changelog.profile_updated_at().alias("updated_at")
    address = when(col("facet") == "profile", typed_field("address", "document")).alias(
        "address"
    )
    version = struct(
        *LOG_ORDER, (-batch_ts).alias("seniority"), "msg_ts", *text_columns, address
    )
    is_profile_upsert = (col("facet") == "profile") & ~changelog.is_tombstone()
    state_df = (
        records.select(
            "user_id",
            "facet",
            version.alias("version"),
            when(is_profile_upsert, batch_ts).alias("profiled"),
        )
        .groupBy("user_id")
        .agg(
            *changelog.latest_facet_aggregates(col("version")),
            F.min("profiled").alias("first_profiled"),
        )
    )

    def has_changed(facet: str) -> Column:
        return col(facet)["seniority"].eqNullSafe(-batch_ts)

    should_publish = when(
        col("profile.json").isNotNull(), greatest(*map(has_changed, FACETS))
    ).otherwise(has_changed("profile") & (col("first_profiled") != batch_ts))
    needs_flag = has_changed("privacy") & col("privacy.json").isNotNull()
    return state_df.where(should_publish | needs_flag).select(
        "user_id",
        *(col(facet)["json"].alias(facet) for facet in FACETS),
        "profile.updated_at",
        "profile.address",
        "privacy.msg_ts",
        should_publish.alias("has_news"),
        (has_changed("profile") & col("profile.json").isNotNull()).alias(
            "needs_zipcode"
        ),
        needs_flag.alias("needs_flag"),
    )
