"""Near-duplicate document detection."""
