"""Multi-step pipelines that build a star schema from scratch and validate it."""
