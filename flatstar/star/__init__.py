"""The star schema: dimensions, the fact table, initial loads and incremental merges."""
