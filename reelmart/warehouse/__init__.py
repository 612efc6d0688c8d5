"""Relation definitions, read access and refresh logic for the published warehouse."""
