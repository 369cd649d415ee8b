"""Student's t distribution, for tests and intervals over a few aggregated rows."""

from __future__ import annotations

import math


def incomplete_beta(x: float, a: float, b: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # below this the fraction converges fast
        return 1 - incomplete_beta(1 - x, b, a)
    value = 1.0
    for m in range(100 + int(2 * math.sqrt(max(a, b))), -1, -1):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) if m else 0.0
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        value = 1 + odd / value
        if m:
            value = 1 + even / value
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(scale + a * math.log(x) + b * math.log1p(-x)) / (a * value)


def two_sided(t: float, df: float) -> float:
    """The chance of a value at least as far from 0 as ``t``."""
    return incomplete_beta(df / (df + t * t), df / 2, 0.5)


def reach(df: float, chance: float = 0.05) -> float:
    """How far from 0 a value lies that is exceeded, on either side, with this chance."""
    low, high = 0.0, 1.0
    while two_sided(high, df) > chance:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if two_sided(middle, df) > chance else (low, middle)
    return (low + high) / 2
