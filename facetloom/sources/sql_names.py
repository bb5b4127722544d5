"""Expose stored tables to Spark SQL as views in the session catalog."""

from __future__ import annotations

from facetloom.sources.workspace import Workspace


def register_view(workspace: Workspace, name: str, query: str) -> None:
    """Create or replace the view ``namespace.view``, creating the namespace in the workspace if needed."""
    namespace = name.rpartition(".")[0]
    location = workspace.path(f"namespaces/{namespace}")
    workspace.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :home", {"home": location}
    )
    workspace.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
