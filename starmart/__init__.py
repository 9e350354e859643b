"""Spark pipelines that turn raw feeds into a validated star schema and KPI marts."""

__version__ = "0.1.0"
