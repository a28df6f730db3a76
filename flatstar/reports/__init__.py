"""Standard reports on a loaded star schema."""
