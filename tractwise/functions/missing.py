"""Missing-value rules and rate arithmetic as Spark SQL text.

The survey prints six in-band codes in place of an estimate when the value is
missing, suppressed or not applicable; any other negative number is an ordinary
value. A cell is cleaned once, and ratios and sums are built from cleaned
values. Arguments are SQL expressions; bulk jobs compile hundreds of formulas,
and text costs one call for each projection instead of one for each operator.
"""

from __future__ import annotations

from collections.abc import Sequence

#: The survey's missing-value codes.
SENTINELS: tuple[int, ...] = (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def cleaned(x: str) -> str:
    """The value, or NULL for a missing-value code."""
    return f"CASE WHEN {x} NOT IN {SENTINELS} THEN {x} END"


def summand(x: str) -> str:
    """The cleaned value as it enters a sum: NULL counts as 0."""
    return f"coalesce({cleaned(x)}, 0D)"


def ratio(n: str, d: str) -> str:
    """Cleaned ``n`` over ``d``; NULL unless ``d`` is positive, which no code is."""
    return f"({cleaned(n)}) / CASE WHEN {d} > 0 THEN {d} END"


def clamped(x: str) -> str:
    """Clamp to [0, 1]; NULL stays NULL and NaN (ordered above 1) becomes 1."""
    return f"CASE WHEN {x} < 0 THEN 0 WHEN {x} > 1 THEN 1 ELSE {x} END"


def weighted(terms: Sequence[tuple[float, str]]) -> str:
    """Left-to-right sum of terms times weights; any NULL term makes it NULL."""
    return " + ".join(f"({term} * {float(weight)!r}D)" for weight, term in terms)
