"""History and latest-state catalog tables in a transactional table format, such as Iceberg.

They replace the Parquet tables in ``TableService`` and can be read by other engines. They store only
the user ID, the four facets and the two timestamps, so the topic must deliver records in log order, as
Kafka does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.functions import partitioning

from facetloom.domain import FACETS, LOG_ORDER
from facetloom.operators.relational import latest_per_key

COLUMNS = {
    **dict.fromkeys(("user_id", *FACETS), "string"),
    "event_time": "timestamp",
    "ingestion_ts": "timestamp",
}


class _CatalogTable:
    """A catalog table, created with daily partitions on ``ingestion_ts`` if it does not exist."""

    needs_distinct_records = True
    passes = 2

    def __init__(self, spark: SparkSession, name: str, provider: str = "iceberg"):
        self.spark = spark
        self.name = name
        if not spark.catalog.tableExists(name):
            empty_df = spark.createDataFrame(
                [], ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS.items())
            )
            empty_df.writeTo(name).using(provider).partitionedBy(
                partitioning.days("ingestion_ts")
            ).create()

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def truncate(self) -> list[str]:
        self.spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": self.name})
        return []


class CatalogHistory(_CatalogTable):
    """An append-only history of every record in the topic."""

    def absorb(self, df: DataFrame, batch: str) -> None:
        # Replays keep their ingestion_ts and commits are atomic, so one match means the whole batch was written.
        ingestion_ts = timestamp_micros(
            lit(df.select(unix_micros("ingestion_ts")).first()[0])
        )
        if self.read().where(col("ingestion_ts") == ingestion_ts).isEmpty():
            df.select(*self.read().columns).write.insertInto(self.name)


class CatalogLatest(_CatalogTable):
    """The latest event for each user, upserted from each batch."""

    def absorb(self, df: DataFrame, batch: str) -> None:
        events_df = df.where(col("user_id").isNotNull()).select(*COLUMNS, *LOG_ORDER)
        latest_df = (
            latest_per_key(events_df, ["user_id"], LOG_ORDER)
            .select(*COLUMNS)
            .alias("incoming")
        )
        merge_condition = col("incoming.user_id") == col(f"{self.name}.user_id")
        latest_df.mergeInto(
            self.name, merge_condition
        ).whenMatched().updateAll().whenNotMatched().insertAll().merge()
