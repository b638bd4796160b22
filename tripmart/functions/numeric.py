"""Exact money and mean aggregates, unit rates and approximate percentiles.

Floating-point sums depend on row order, so a double sum rounded to cents can
land on either side of a tie depending on how Spark split the input. The
aggregates here accumulate finite values exactly, as two long sums (integer part
and millionths; exact for values with up to ``ACCUMULATOR_SCALE`` decimal
places), round half away from zero on the exact result and only then return a
double. Non-finite inputs keep IEEE meaning: any
NaN makes the result NaN, infinities propagate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept from each input value before it is accumulated.
ACCUMULATOR_SCALE = 6
_UNITS = 10**ACCUMULATOR_SCALE

# Sketches merged from many tasks miss by up to twice n / accuracy, so this keeps ranks within n / 10,000.
DEFAULT_ACCURACY = 20_000

# Items that a stored sketch keeps at its top level: percentiles miss by about 0.2 % of the ranks, in at most some 50 kB.
SKETCH_ITEMS = 1_600

# Values from here on are summed as doubles: long sums of them could overflow.
_LARGE = 1e9


def _as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _is_small(x: Column) -> Column:
    return F.abs(x) < _LARGE


def _other_sum(x: Column) -> Column:
    """Sum of NaN, infinities and values too large for long sums; null when there are none."""
    return F.sum(F.when(~_is_small(x), x))


def _exact_total(x: Column) -> Column:
    """Exact sum, as a decimal, of the values of ``x`` below ``_LARGE``.

    Each value is split into its integer part and its fraction in millionths;
    both are summed as longs, which is exact and stays on Spark's fast
    fixed-width aggregation path. Only the per-group result becomes a decimal.
    Millionths are rounded by ``floor``, because ``round`` makes a decimal of every value.
    """
    small = F.when(_is_small(x), x)
    whole = F.floor(small)
    frac = F.floor((small - whole) * F.lit(float(_UNITS)) + F.lit(0.5))
    total = F.sum(whole).cast("decimal(38,0)") + (
        F.sum(frac).cast(f"decimal(38,{ACCUMULATOR_SCALE})") / F.lit(_UNITS)
    ).cast(f"decimal(38,{ACCUMULATOR_SCALE})")
    return total.cast(f"decimal(38,{ACCUMULATOR_SCALE})")


def exact_sum(c: Column | str, places: int) -> Column:
    """Aggregate: sum rounded half away from zero to ``places``; nulls skipped.

    An all-null group gives null.
    """
    x = _as_double(c)
    total, other = _exact_total(x), _other_sum(x)
    return F.when(other.isNull(), F.round(total, places).cast("double")).otherwise(
        F.round(other + F.coalesce(total.cast("double"), F.lit(0.0)), places))


def exact_mean(c: Column | str, places: int) -> Column:
    """Aggregate: arithmetic mean rounded half away from zero to ``places``.

    The quotient is rounded once, on exact integers:
    ``floor((2 * |sum| * 10^places + n) / (2 * n))``, so no intermediate decimal
    rounding can push a value across a tie.
    """
    x = _as_double(c)
    s, n, other = _exact_total(x), F.count(x), _other_sum(x)
    unit = 10**places
    num = F.abs(s) * F.lit(2 * unit) + n
    den = n * F.lit(2)
    q = (num - num % den) / den
    magnitude = q.cast("double") / F.lit(float(unit))
    exact = F.when(n > 0, F.when(s < 0, -magnitude).otherwise(magnitude))
    return F.when(other.isNull(), exact).otherwise(
        F.round((other + F.coalesce(s.cast("double"), F.lit(0.0))) / n, places))


def percentiles(
    c: Column | str, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY, nan_high: bool = True
) -> Column:
    """Aggregate: array of observed-value percentiles (never interpolated).

    The rank of each answer is within ``2 * n / accuracy`` of the exact one; one
    sketch per group serves every probability. With ``nan_high`` (for floating
    columns) NaN ranks above every number: the sketch sees it as +infinity and
    an answer of +infinity is reported as NaN when the group held a NaN and no
    real +infinity.
    """
    x = F.col(c) if isinstance(c, str) else c
    if not nan_high:
        return F.percentile_approx(x, list(probs), accuracy)
    inf = F.lit(float("inf"))
    sketch = F.percentile_approx(F.when(F.isnan(x), inf).otherwise(x), list(probs), accuracy)
    nan_is_top = (F.count_if(F.isnan(x)) > 0) & (F.count_if(x == inf) == 0)
    return F.transform(sketch, lambda v: F.when(nan_is_top & (v == inf), F.lit(float("nan"))).otherwise(v))


def value_sketch(c: Column | str) -> Column:
    """Aggregate: a summary of limited size, for :func:`sketched_percentiles`; nulls are left out.

    The sketch takes no NaN and holds +infinity in its place.
    """
    x = _as_double(c)
    return F.kll_sketch_agg_double(F.when(F.isnan(x), F.lit(float("inf"))).otherwise(x), F.lit(SKETCH_ITEMS))


def sketched_percentiles(sketch: Column | str, nans: Column | str, infs: Column | str, probs: Sequence[float]) -> Column:
    """Aggregate: array of observed-value percentiles over the values of all summaries in the group.

    ``nans`` and ``infs`` count the NaN and +infinity among each summary's values. NaN ranks
    above every number.
    """
    merged = F.kll_merge_agg_double(sketch)
    every, left_out = F.kll_sketch_get_n_double(merged), F.sum(nans)

    def value(p: float) -> Column:
        found = F.kll_sketch_get_quantile_double(merged, F.lit(p))
        is_nan = (F.ceil(F.lit(p) * every) > every - left_out) | ((found == float("inf")) & (F.sum(infs) == 0))
        return F.when(is_nan, F.lit(float("nan"))).otherwise(found)

    return F.array(*(value(p) for p in probs))


def ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """Per-row ``num / den`` rounded half away from zero on its shortest decimal form.

    Null when either side is null or the denominator is zero; NaN propagates.
    """
    return F.round(F.try_divide(num, den), places)
