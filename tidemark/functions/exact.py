"""Sums of doubles that don't depend on the order of the rows.

Adding doubles rounds after every step, so another partitioning can give another
last digit, and a total near half a cent can round to another cent. Here each value is
split into whole numbers of 2^32, 1, 2^-32 and 2^-64, which are summed as integers
without any rounding. The total is rounded once, when the four sums are put together.

The sums can be stored, added to and taken away from later: taking an amount away
leaves exactly the sums of the others.

Values from 2^70 on, infinities and NaN have no such parts. They are summed as
doubles, in ``wild``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB = float(2**32)
_PARTS = ("high", "ones", "low", "lowest", "wild", "n")


def amount_parts(amount: Column, sign: Column | int = 1) -> Column:
    """An amount as a struct of summable parts; with ``sign`` -1 it is taken away."""
    size = F.abs(amount)
    tame = size < float(2**70)
    sign = F.lit(sign) if isinstance(sign, int) else sign
    direction = F.when(amount < 0, -sign).otherwise(sign).cast("long")
    high = F.floor(size / _LIMB)
    rest = size - high * _LIMB
    ones = F.floor(rest)
    low = (rest - ones) * _LIMB
    lowest = (low - F.floor(low)) * _LIMB
    parts = [F.when(tame, direction * part) for part in (high, ones, F.floor(low), F.floor(lowest))]
    parts += [F.when(~tame, amount * sign), F.when(amount.isNotNull(), sign.cast("long"))]
    return F.struct(*[part.alias(name) for part, name in zip(parts, _PARTS)])


def sum_parts(parts: Column, window=None) -> Column:
    """The sum of structs of parts, in a group or over ``window``."""
    sums = [F.sum(parts[name]) for name in _PARTS]
    return F.struct(*[(s.over(window) if window is not None else s).alias(name) for s, name in zip(sums, _PARTS)])


def add_parts(terms: Sequence[Column]) -> Column:
    """The sum of several structs of parts in one row; a null struct adds nothing."""
    def add(name: str) -> Column:
        whole = F.coalesce(terms[0][name], F.lit(0))
        for term in terms[1:]:
            whole = whole + F.coalesce(term[name], F.lit(0))
        return whole

    return F.struct(*[add(name).alias(name) for name in _PARTS])


def parts_total(parts: Column) -> Column:
    """The total as a double, null if no amount is left in it."""
    fraction = (F.coalesce(parts["lowest"], F.lit(0)) / _LIMB + F.coalesce(parts["low"], F.lit(0))) / _LIMB
    whole = F.coalesce(parts["high"], F.lit(0)) * _LIMB + (F.coalesce(parts["ones"], F.lit(0)) + fraction)
    return F.when(parts["n"] > 0, whole + F.coalesce(parts["wild"], F.lit(0.0)))


def exact_sum(amount: Column) -> Column:
    """The sum of a group's amounts, the same for any order of its rows; null without amounts."""
    return parts_total(sum_parts(amount_parts(amount)))
