"""Facetloom: build query-ready tables from user data change feeds with PySpark."""

from facetloom.session import build_session, configure

__all__ = ["build_session", "configure"]
