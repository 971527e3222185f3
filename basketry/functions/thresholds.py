"""Validation of minimum support and confidence, and conversion of minimum support to a basket count."""

from __future__ import annotations

import math
from dataclasses import dataclass

_MAX_COUNT = 2**63 - 1


def validate_min_support(min_support: float) -> float:
    value = float(min_support)
    if not 0 < value < math.inf:
        raise ValueError(
            f"the minimum support must be a finite number above 0, not {min_support}"
        )
    return value


def validate_min_confidence(min_confidence: float) -> float:
    value = float(min_confidence)
    if not 0 <= value <= 1:
        raise ValueError(
            f"the minimum confidence must lie between 0 and 1, not {min_confidence}"
        )
    return value


@dataclass(frozen=True)
class Threshold:
    """The minimum support count required for an itemset to be frequent.

    A ``min_support`` up to 1 is a fraction of the baskets, and a larger value is an absolute count; both round up.
    The fraction is multiplied in double precision, so 0.07 of 100 baskets requires 8. The result is at least
    ``floor``, which prevents every itemset in a small input from being frequent, but is 0 if there are no baskets.
    """

    min_support: float
    floor: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "min_support", validate_min_support(self.min_support))

    @classmethod
    def at_least(cls, count: int) -> Threshold:
        """Create a threshold from an absolute count. Unlike with ``min_support``, 1 means one basket."""
        return cls(math.ulp(0.0), floor=max(count, 1))

    def count(self, basket_count: int) -> int:
        if basket_count == 0:
            return 0
        required_count = (
            self.min_support * basket_count
            if self.min_support <= 1
            else self.min_support
        )
        return min(max(self.floor, math.ceil(required_count)), _MAX_COUNT)

    def sql(self, basket_count: str) -> str:
        """Return the SQL equivalent of ``count`` for a basket count column."""
        required_count = f"{self.min_support!r}D" + (
            f" * {basket_count}" if self.min_support <= 1 else ""
        )
        return f"if({basket_count} > 0, greatest({self.floor}L, ceil({required_count})), 0L)"
