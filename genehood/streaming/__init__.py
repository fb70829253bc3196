"""Incremental jobs over hit tables that grow: ingest, upserts and refreshes."""
