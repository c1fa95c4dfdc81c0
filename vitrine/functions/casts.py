"""Casts that return NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """A float account id such as ``7.0`` as a long, rounded half away from zero.

    Out-of-range or non-finite values give NULL.
    """
    return F.round(_col(c)).try_cast("bigint")


def safe_long(c: Column | str) -> Column:
    """Any value as a long, NULL where it does not convert."""
    return _col(c).try_cast("bigint")


def safe_decimal(c: Column | str, type_name: str = MONEY) -> Column:
    """Any value as a money decimal, NULL where it does not convert."""
    return _col(c).try_cast(type_name)
