"""Market analysis: price levels, indices, geography and listing lifecycles."""
