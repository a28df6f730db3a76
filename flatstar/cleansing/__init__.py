"""Data cleansing for staged offers: spelling normalization, area reviews and town matching."""
