"""Whole jobs over a folder of tables: each reads its inputs and composes operators."""
