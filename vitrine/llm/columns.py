"""Column helpers for work inside arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it.

    Inside array functions a plain mention would be computed again for every
    element. A null ``value`` is passed on as null.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(values: Column) -> Column:
    """Sum of an array of whole numbers, 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)


def sums_before(values: Column) -> Column:
    """For each element, the sum of the elements before it.

    Sums of blocks keep the work close to linear for arrays of any length.
    """
    def with_blocks(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / _BLOCK).cast("int")),
                             lambda k: total(F.slice(v, k * _BLOCK + 1, F.lit(_BLOCK))))
        bases = lambda b: F.transform(b, lambda _, k: total(F.slice(b, F.lit(1), k)))
        return let(let(blocks, bases), lambda base: F.transform(
            v, lambda _, i: F.get(base, F.floor(i / _BLOCK).cast("int"))
            + total(F.slice(v, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK))))

    return let(values, with_blocks)
