"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from formulary.schema import DIMENSIONS


def dims_mask(prefix: str = "") -> F.Column:
    """Bit i set when dimension i (canonical order) is non-NULL."""
    expr = F.lit(0)
    for i, d in enumerate(DIMENSIONS):
        expr = expr + F.when(F.col(prefix + d).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return expr
