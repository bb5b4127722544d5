"""A table service that exposes all four of its tables as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from facetloom.domain import MARKETING_NAMESPACE, USER_NAMESPACE
from facetloom.sources.sql_names import register_view
from facetloom.sources.workspace import Workspace
from facetloom.streaming.event_tables import (
    CampaignProfileTable,
    HistoryTable,
    LatestTable,
    MarketingTable,
    TableService,
)
from facetloom.streaming.service import StreamSettings


class Warehouse(TableService):
    """Maintains the history table, the latest table and both marketing profile tables, with a SQL view for each.

    Each view is pinned to a snapshot of its table's data directories and is recreated after every batch, so
    queries see only complete batches and no superseded rows.
    """

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        namespaces = {
            USER_NAMESPACE: [HistoryTable(workspace), LatestTable(workspace)],
            MARKETING_NAMESPACE: [
                MarketingTable(workspace),
                CampaignProfileTable(workspace),
            ],
        }
        self._named = {
            f"{namespace}.{table.name}": table
            for namespace, tables in namespaces.items()
            for table in tables
        }
        super().__init__(workspace, list(self._named.values()), settings)

    def attach(self) -> None:
        """Register a view of each table's current snapshot. A new session needs no other setup to query them."""
        for name, table in self._named.items():
            register_view(self.workspace, name, table.as_sql())

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        super().write(batch_df, batch_id)
        self.attach()

    def reset(self) -> list[str]:
        obsolete_dirs = super().reset()
        self.attach()
        return obsolete_dirs
