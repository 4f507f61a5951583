"""Column builders for the shared marketplace measures.

Money stays in decimals end to end. A ratio is computed as an exact decimal
quotient (at least 14 fractional digits for the magnitudes involved) and
rounded once, half away from zero, then returned as a double. Averages are
written as sum / count for the same reason: Spark's decimal ``avg`` rounds to
six places before any later rounding, and an integer ``avg`` is a double.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_SUM = T.DecimalType(22, 2)
COUNT_DEC = T.DecimalType(19, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Sum of a two-place money column, typed decimal(22,2)."""
    return F.sum(col(c)).cast(MONEY_SUM)


def added_up(totals: DataFrame, names: Iterable[str]) -> list[Column]:
    """Sums of columns that are sums already, each with its own type."""
    return [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in names]


def rounded_div(num: str | Column, den: str | Column, places: int = 2,
                num_type: T.DecimalType = MONEY_SUM,
                den_type: T.DecimalType = COUNT_DEC) -> Column:
    """round(num / den, places), half away from zero, as a double; NULL when den is 0 or NULL."""
    q = F.try_divide(col(num).cast(num_type), col(den).cast(den_type))
    return F.round(q, places).cast(T.DoubleType())


def r2_mean(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """Rounded mean from a sum and a count (money or integer sums)."""
    return rounded_div(total, count, places)


def pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """round(100 x part / whole, places) for integer counts."""
    return rounded_div(col(part).cast(T.LongType()) * F.lit(100), whole, places,
                       num_type=T.DecimalType(21, 0))


def money_pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """round(100 x part / whole, places) for money amounts."""
    return rounded_div(col(part) * F.lit(Decimal(100)), whole, places,
                       num_type=T.DecimalType(24, 2), den_type=MONEY_SUM)


def flag_sum(c: str | Column) -> Column:
    """Sum of a 0/1 tinyint flag as a bigint."""
    return F.sum(col(c).cast(T.LongType()))


def month(c: str | Column) -> Column:
    """Calendar month bucket, 'yyyy-MM'."""
    return F.date_format(col(c), "yyyy-MM")


def iso_year_week(c: str | Column) -> Column:
    """ISO week-year x 100 + ISO week number (weeks start Monday)."""
    d = col(c)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast(T.IntegerType())


def months_between_buckets(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast(T.IntegerType())
