"""FX price conversion using per-pair rules and spot rates, plus analysis of the source feeds."""
