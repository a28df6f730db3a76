"""Ingest raw export records into the typed staging table and quarantine invalid ones."""
