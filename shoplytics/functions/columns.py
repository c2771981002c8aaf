"""Scalar column expressions for coded values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplytics.schemas import AGE_BANDS, UNKNOWN_BAND, UNKNOWN_GENDER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age, unknown: str | None = UNKNOWN_BAND) -> Column:
    """Band label of an age code; 0 and NULL give ``unknown`` (or NULL if it is None)."""
    age = _col(age)
    expr = reduce(lambda acc, cb: acc.when(age == cb[0], F.lit(cb[1])),
                  AGE_BANDS[1:], F.when(age == AGE_BANDS[0][0], F.lit(AGE_BANDS[0][1])))
    return expr.otherwise(F.lit(unknown))


def normalized_age(age, fill: int = -1) -> Column:
    """Age code with 0 and NULL replaced by ``fill``."""
    return F.coalesce(F.nullif(_col(age), F.lit(0)), F.lit(fill)).cast("int")


def normalized_gender(gender, fill: int = -1) -> Column:
    """Gender code with 2 (unknown) and NULL replaced by ``fill``."""
    return F.coalesce(F.nullif(_col(gender), F.lit(UNKNOWN_GENDER)), F.lit(fill)).cast("int")


def known_gender(gender) -> Column:
    """True for female (0) or male (1)."""
    return _col(gender).isin(0, 1)


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def seeded_unit(seed: int, *parts) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the values of ``parts``.

    Taken from the first 15 hex digits of an MD5 digest, so it is the same on every
    partitioning and every run.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[_col(p).cast("string") for p in parts])
    return seeded_int(key) / F.lit(float(16 ** 15))


def seeded_int(key: Column) -> Column:
    """A non-negative 60-bit integer hashed from a string column."""
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def seeded_index(seed: int, n, *parts) -> Column:
    """An integer in [0, n) drawn from ``seed`` and ``parts``; ``n`` may be a column."""
    key = F.concat_ws(":", F.lit(str(seed)), *[_col(p).cast("string") for p in parts])
    n = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(seeded_int(key), n.cast("bigint"))
