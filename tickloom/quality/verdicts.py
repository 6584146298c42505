"""Raise errors for data quality violations."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_EXAMPLES = 10


class QualityError(ValueError):
    """A data quality check failed. The message shows a sample; `violations` holds all rows."""

    def __init__(
        self, message: str, violations: DataFrame, limit: int = _MAX_EXAMPLES
    ) -> None:
        self.violations = violations
        self.count = violations.count()
        self.examples = [row.asDict() for row in violations.take(limit)]
        super().__init__(f"{message}: {self.count} found, such as {self.examples}")


def enforce_check(
    violations: DataFrame, message: str, strict: bool = True
) -> DataFrame:
    """Return the violations, or raise `QualityError` if there are any and `strict` is set."""
    if strict and not violations.isEmpty():
        raise QualityError(message, violations)
    return violations
