"""Pipelines that span multiple medallion layers."""
