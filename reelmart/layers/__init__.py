"""Medallion layer transformations: bronze (casting), silver (enrichment), gold (aggregation)."""
