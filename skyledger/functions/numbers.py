"""Lenient number parsing and exact half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import col_

MONEY = "decimal(28,10)"
MONEY_OUT = "decimal(28,6)"


def lenient_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """Decimal text (exponents allowed) as a decimal; NULL when unreadable.

    ``n/a``, ``NaN``, infinities, empty text and anything else that is not a
    finite number give NULL.
    """
    return col_(c).try_cast(dtype)


def lenient_double(c: Column | str) -> Column:
    """Text as a double; NULL when unreadable or not finite."""
    d = col_(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def whole_digits_or_zero(c: Column | str) -> Column:
    """The value when it is a run of ASCII digits, else 0 (signs, fractions, '-' give 0)."""
    c = col_(c)
    return F.coalesce(
        F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint")), F.lit(0).cast("bigint")
    )


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum, rounded half-even to 6 places once, after summing."""
    return round_money(F.sum(col_(c)))


def round_money(c: Column | str) -> Column:
    return F.bround(col_(c), 6).cast(MONEY_OUT)


def money_double(c: Column | str) -> Column:
    """A money amount as a metric value: a double rounded to 8 places."""
    return F.round(col_(c).cast("double"), 8)


def half_even_percent(part: Column | str, whole: Column | str, places: int) -> Column:
    """100 x part / whole rounded half-even to ``places`` decimals, computed exactly.

    Integer quotient and remainder decide the rounding, so ties are real ties
    and binary float error cannot move a result.  NULL when ``whole`` is 0.
    """
    return half_even_ratio(col_(part).cast("bigint") * F.lit(100), col_(whole), places)


def half_even_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den of non-negative integers rounded half-even to ``places`` decimals."""
    scale = 10 ** places
    n = col_(num).cast("bigint") * F.lit(scale)
    d_raw = col_(den).cast("bigint")
    d = F.when(d_raw == 0, F.lit(1).cast("bigint")).otherwise(d_raw)
    r = F.pmod(n, d)
    q = ((n - r) / d).cast("bigint")
    rounded = (
        F.when(r * 2 > d, q + 1)
        .when((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    value = (rounded / F.lit(float(scale))) if places else rounded
    return F.when(d_raw != 0, value)


def half_even_mean(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean of integers rounded half-even to ``places`` decimals, exactly; NULL if no rows."""
    return half_even_ratio(total, count, places)


def half_even_decimal_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den for a non-negative exact decimal ``num`` and a positive count ``den``,
    rounded half-even to ``places`` decimals, exactly.

    The quotient from decimal division may be off by one in its last place; the
    exact remainder corrects it before the rounding decision.
    """
    scaled = col_(num).cast("decimal(38,9)") * F.lit(10 ** places)
    d = col_(den).cast("decimal(20,0)")
    d_safe = F.when(d == 0, F.lit(1).cast("decimal(20,0)")).otherwise(d)
    q0 = F.floor(scaled / d_safe).cast("decimal(38,0)")
    r0 = scaled - q0 * d_safe
    q = F.when(r0 < 0, q0 - 1).when(r0 >= d_safe, q0 + 1).otherwise(q0)
    r = scaled - q * d_safe
    rounded = (
        F.when(r * 2 > d_safe, q + 1)
        .when((r * 2 == d_safe) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(d != 0, (rounded / F.lit(10 ** places)).cast("double"))
