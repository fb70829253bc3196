"""Reusable column expressions: gene-name keys and report text."""
