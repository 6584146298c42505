"""Domain-independent time-series operators that stay parallel under data skew."""
