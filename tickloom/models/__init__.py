"""Models trained on the feeds: volatility fits and forecasts, correction risk, rule suggestions."""
