"""Data quality checks for staging and the star schema."""
