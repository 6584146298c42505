"""FX price conversion and gap-aware rolling standard deviations for market data in PySpark."""

__version__ = "0.1.0"
