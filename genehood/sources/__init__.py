"""Readers and writers: parquet tables, raw hit and FASTA text, CSV/TSV/FASTA sinks."""
