"""Fragments for the DuckDB cross-check queries that sit beside each report.

DuckDB divides decimals as doubles, so exact rounding is written in integers:
with N and D the operands scaled to whole numbers, the quotient rounded half
away from zero to p places is sign(N*D) * ((2|N|*10^p + |D|) // (2|D|)) / 10^p.
"""

from __future__ import annotations


def r(num: str, den: str, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> str:
    """SQL for round(num / den, places), half away from zero, as a DOUBLE; NULL if den = 0."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + places)})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {10 ** places} END)")


def r2_money(num: str, den: str) -> str:
    """round(money / count, 2)."""
    return r(num, den, 2, num_scale=2)


def pct(part: str, whole: str, places: int = 2) -> str:
    """round(100 x part / whole, places) for integer counts."""
    return r(f"100 * ({part})", whole, places)


def money_pct(part: str, whole: str) -> str:
    """round(100 x part / whole, 2) for money amounts."""
    return r(f"100 * ({part})", whole, 2, num_scale=2, den_scale=2)


def gmv(expr: str = "gmv_eur") -> str:
    return f"CAST(sum({expr}) AS DECIMAL(22,2))"


def big(expr: str) -> str:
    return f"CAST({expr} AS BIGINT)"
