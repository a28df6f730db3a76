"""Models trained on offers: prices, building types, area errors and town segments."""
