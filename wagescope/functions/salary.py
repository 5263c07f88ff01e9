"""Salary rules: the posting's pay range, annualisation and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours in a working year and months in a year, used to annualise pay.
HOURS_PER_YEAR = 2080
MONTHS_PER_YEAR = 12

# When only one pay figure is known, the range is that figure -15% / +15%.
RANGE_LOW = 0.85
RANGE_HIGH = 1.15


def _counts(value: Column) -> Column:
    """A pay value counts when it is present and positive (NaN is nulled on read)."""
    return value.isNotNull() & ~F.isnan(value) & (value > 0)


def _usable(value: Column) -> Column:
    return F.when(_counts(value), value)


def salary_mid_exact(med: Column, low: Column, high: Column) -> Column:
    """Untruncated mid-point: med, else (min + max) / 2, else max, else min."""
    med_, low_, high_ = _usable(med), _usable(low), _usable(high)
    return F.coalesce(med_, (low_ + high_) / F.lit(2.0), high_, low_)


def salary_range(med: Column, low: Column, high: Column) -> tuple[Column, Column, Column]:
    """(SalaryMin, SalaryMid, SalaryMax) in the advert's own pay unit.

    Arithmetic is in doubles and each result is truncated toward zero, so a
    median of 100000 alone gives 85000, 100000 and 114999. All three are null
    when no pay value counts.
    """
    mid = salary_mid_exact(med, low, high)
    med_, low_, high_ = _usable(med), _usable(low), _usable(high)
    smin = F.coalesce(low_, F.lit(RANGE_LOW) * med_, F.lit(RANGE_LOW) * mid)
    smax = F.coalesce(high_, F.lit(RANGE_HIGH) * med_, F.lit(RANGE_HIGH) * mid)
    present = mid.isNotNull()
    return (
        F.when(present, smin.cast("bigint")),
        mid.cast("bigint"),
        F.when(present, smax.cast("bigint")),
    )


def annualized(amount: Column, pay_type: Column) -> Column:
    """Yearly amount: hourly x 2080, monthly x 12, anything else (null included) unchanged."""
    upper = F.upper(pay_type)
    return (F.when(upper == "HOURLY", amount * F.lit(HOURS_PER_YEAR))
            .when(upper == "MONTHLY", amount * F.lit(MONTHS_PER_YEAR))
            .otherwise(amount))


def clipped(value: Column, low, high) -> Column:
    """Clip to [low, high]; null stays null (a null comparison matches no branch)."""
    return (F.when(value < F.lit(low), F.lit(low))
            .when(value > F.lit(high), F.lit(high))
            .otherwise(value))
