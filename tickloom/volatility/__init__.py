"""Rolling standard deviations of hourly price snapshots, and metrics derived from them."""
