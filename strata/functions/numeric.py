"""Numeric column helpers that stay inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` places with ties to even on the scaled binary value, as NumPy does."""
    c = col_of(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lower: float | None = None, upper: float | None = None) -> Column:
    """Clamp to [lower, upper]; either bound may be absent; NULL stays NULL."""
    c = col_of(c)
    out = c
    if lower is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(c > F.lit(upper), F.lit(upper)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def nan_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def compound_adjust(value: Column | str, period: Column | str, base_period: int = 2023, rate: float = 0.04,
                    direction: str = "shrink") -> Column:
    """Back-project a base-period value: ``v / (1 + rate)^(period - base)``, rounded half-even to 0 dp.

    ``direction='grow'`` multiplies instead, so earlier periods come out lower.
    """
    value, period = col_of(value), col_of(period)
    factor = F.pow(F.lit(1.0 + rate), (period - F.lit(base_period)).cast("double"))
    adjusted = value / factor if direction == "shrink" else value * factor
    return round_half_even(adjusted, 0)


def engagement_rate(like: Column | str, danmaku: Column | str, reply: Column | str, view: Column | str) -> Column:
    """(like + danmaku + reply) / view × 100; NULL when view is 0 or a term is NULL."""
    total = col_of(like) + col_of(danmaku) + col_of(reply)
    return F.try_divide(total.cast("double"), col_of(view).cast("double")) * F.lit(100.0)


def log1p_col(c: Column | str) -> Column:
    return F.log1p(col_of(c).cast("double"))


def quality_score(message: Column | str, likes: Column | str, full_chars: int = 30, full_likes: int = 1000) -> Column:
    """0.5·min(chars / 30, 1) + 0.5·min(ln(1 + likes) / ln(1001), 1), half-even to 3 dp.

    chars counts code points; a NULL message has 0 chars and NULL likes count as 0.
    """
    chars = F.length(F.coalesce(col_of(message), F.lit(""))).cast("double")
    likes_c = F.coalesce(col_of(likes), F.lit(0)).cast("double")
    length_part = F.least(chars / F.lit(float(full_chars)), F.lit(1.0))
    like_part = F.least(F.log1p(likes_c) / F.lit(math.log1p(full_likes)), F.lit(1.0))
    return round_half_even(F.lit(0.5) * length_part + F.lit(0.5) * like_part, 3)


def score_band(score: Column | str, low: float = 0.4, high: float = 0.6,
               labels: tuple[str, str, str] = ("负", "中", "正")) -> Column:
    """≥ high is the positive label, ≤ low the negative one, anything between neutral."""
    s = col_of(score)
    return F.when(s >= F.lit(high), F.lit(labels[2])).when(s <= F.lit(low), F.lit(labels[0])).otherwise(F.lit(labels[1]))


def epoch_hour_utc(seconds: Column | str) -> Column:
    """UTC hour 0–23 of epoch seconds, independent of the session time zone."""
    s = col_of(seconds).cast("long")
    return F.floor(F.pmod(s, F.lit(86400)) / F.lit(3600)).cast("int")
