"""Helpers for inspecting a DataFrame's executed physical plan."""

from __future__ import annotations


def get_executed_operators(df) -> list:
    """Return the physical operators of a DataFrame that has already been collected."""

    def walk(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        children = node.children()
        return [
            node,
            *(
                descendant
                for i in range(children.size())
                for descendant in walk(children.apply(i))
            ),
        ]

    return walk(df._jdf.queryExecution().executedPlan())


def get_operator_metrics(
    nodes: list, operator_prefix: str, metric_name: str
) -> list[int]:
    """Return the given metric for each operator whose name starts with ``operator_prefix``."""
    return [
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.nodeName().startswith(operator_prefix)
    ]
