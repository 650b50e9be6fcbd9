"""Models trained on warehouse data: risk scores, rates, segments and forecasts."""
