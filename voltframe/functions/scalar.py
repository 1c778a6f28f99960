"""Column-to-column functions: parsing, market time, calendar encodings, payoffs.

All are built from Spark's own expressions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(c: Column) -> Column:
    """Text to DOUBLE; empty, non-numeric and NaN text become NULL."""
    parsed = F.trim(c).try_cast("double")
    return F.when(F.isnan(parsed), F.lit(None).cast("double")).otherwise(parsed)


def decimal_comma(c: Column) -> Column:
    """Text with a decimal comma ("10,5") to DOUBLE; thousands separators are not handled."""
    return to_double(F.translate(c, ",", "."))


def to_int(c: Column) -> Column:
    """Text holding a whole number to INT, else NULL ("1.0" and "1a" are NULL)."""
    text = F.trim(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def market_timestamp(delivery_date: Column, hour: Column) -> Column:
    """Hour-ending label of a market period: midnight of the day plus ``hour`` hours.

    Hour 24 is therefore the next midnight.
    """
    return F.timestamp_add("HOUR", hour, delivery_date.cast("timestamp_ntz"))


def hour_index(delivery_date: Column, hour: Column) -> Column:
    """Position on the 24-hour grid: days since 1970-01-01 times 24 plus hour - 1."""
    return F.unix_date(delivery_date).cast("bigint") * 24 + hour.cast("bigint") - 1


def weekday(d: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(d)


def cyclic(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = value.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def year_scaled(year: Column) -> Column:
    """Year as a small number: (year - 2018) * 0.1 + 0.1."""
    return (year.cast("double") - F.lit(2018.0)) * F.lit(0.1) + F.lit(0.1)


def shifted_log(x: Column) -> Column:
    """ln(|x + 100| + 1e-10), with 0 kept at 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(F.log(F.abs(x + F.lit(100.0)) + F.lit(1e-10)))


def signed_log(x: Column) -> Column:
    """sign(x) * ln(|x| + 1e-10), with 0 kept at 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(F.signum(x) * F.log(F.abs(x) + F.lit(1e-10)))


def max_abs_spread(da: Column, id_min: Column, id_max: Column) -> Column:
    """The larger of |da - id_min| and |id_max - da|; NULL if any input is NULL."""
    return F.when(
        da.isNotNull() & id_min.isNotNull() & id_max.isNotNull(),
        F.greatest(F.abs(da - id_min), F.abs(id_max - da)),
    )


def is_hit(f: Column, y: Column) -> Column:
    """A forecast hits when it has the same strict sign as the actual; zero is a miss."""
    return F.coalesce(f * y > 0, F.lit(False))


def sign(x: Column) -> Column:
    """-1, 0 or 1."""
    return F.signum(x)


PAYOFF_RULES = ("shorting", "directional", "signed_actual", "forecast_sized")


def payoff(f: Column, y: Column, rule: str = "shorting") -> Column:
    """Payoff of trading one unit on the sign of forecast ``f`` when ``y`` is realised.

    shorting: +|y| on a hit, else -|y| (a zero forecast loses);
    directional: sign(f*y)*|y|; signed_actual: sign(f*y)*y;
    forecast_sized: sign(f*y)*|f|.
    """
    s = F.signum(f * y)
    if rule == "shorting":
        return F.when(f * y > 0, F.abs(y)).otherwise(-F.abs(y))
    if rule == "directional":
        return s * F.abs(y)
    if rule == "signed_actual":
        return s * y
    if rule == "forecast_sized":
        return s * F.abs(f)
    raise ValueError(f"unknown payoff rule {rule!r}; expected one of {PAYOFF_RULES}")


def pinball(q: Column, y: Column, f: Column) -> Column:
    """Quantile loss max(q*e, (q-1)*e) with e = y - f."""
    e = y - f
    return F.greatest(q * e, (q - F.lit(1.0)) * e)


def gaussian_nll(y: Column, mean: Column, scale: Column) -> Column:
    """Negative log-likelihood of y under Normal(mean, scale)."""
    var = scale * scale
    e = y - mean
    return F.lit(0.5) * (F.lit(math.log(2 * math.pi)) + F.log(var) + e * e / var)
