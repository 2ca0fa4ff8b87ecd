"""Fixed-width vector arithmetic as plain column expressions.

Coefficient and feature vectors are ``array<double>`` of a known width. Writing each slot
out (``a[0] * b[0] + ...``) keeps the arithmetic inside whole-stage code generation,
which higher-order array functions would leave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkreg import DIM


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def slots(v, dim: int = DIM) -> list[Column]:
    v = _c(v)
    return [v.getItem(k) for k in range(dim)]


def vec(parts: list[Column]) -> Column:
    return F.array(*parts)


def zeros(dim: int = DIM) -> Column:
    return F.array(*[F.lit(0.0) for _ in range(dim)])


def add(a, b, dim: int = DIM) -> Column:
    return vec([x + y for x, y in zip(slots(a, dim), slots(b, dim))])


def sub(a, b, dim: int = DIM) -> Column:
    return vec([x - y for x, y in zip(slots(a, dim), slots(b, dim))])


def scale(a, s, dim: int = DIM) -> Column:
    s = s if isinstance(s, Column) else F.lit(float(s))
    return vec([x * s for x in slots(a, dim)])


def axpy(alpha, x, y, dim: int = DIM) -> Column:
    """``y + alpha * x``."""
    alpha = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    return vec([yy + alpha * xx for xx, yy in zip(slots(x, dim), slots(y, dim))])


def dot(a, b, dim: int = DIM) -> Column:
    return reduce(lambda p, q: p + q, [x * y for x, y in zip(slots(a, dim), slots(b, dim))])


def sq_norm(a, dim: int = DIM) -> Column:
    return reduce(lambda p, q: p + q, [x * x for x in slots(a, dim)])


def loop_dot(a, b) -> Column:
    """``dot`` as an array function: shorter code for expressions with many vector operations."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def loop_sq_norm(a) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(a, dim: int = DIM) -> Column:
    return F.sqrt(sq_norm(a, dim))


def coalesce_slots(a, dim: int = DIM) -> Column:
    """Slot-wise null to 0.0 (a missing vector becomes zeros)."""
    return vec([F.coalesce(x, F.lit(0.0)) for x in slots(a, dim)])


def sum_agg(a, dim: int = DIM) -> Column:
    """Slot-wise sum over a group, as an aggregate expression (one hash-aggregate column per slot)."""
    return vec([F.sum(x) for x in slots(a, dim)])


def avg_agg(a, dim: int = DIM) -> Column:
    return vec([F.avg(x) for x in slots(a, dim)])


def is_valid(a, dim: int = DIM) -> Column:
    """Exactly ``dim`` entries, none null."""
    a = _c(a)
    return (F.size(a) == dim) & F.forall(a, lambda x: x.isNotNull())


def is_finite(a) -> Column:
    a = _c(a)
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
