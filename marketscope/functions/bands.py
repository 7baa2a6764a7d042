"""Threshold labels: the first cut a value reaches gives its label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, cuts, default: str, null_label: str | None = None) -> Column:
    """Label ``value`` by the first ``(threshold, label)`` pair with ``value >= threshold``.

    NULL values get ``null_label`` (NULL when not given); values under every cut get ``default``.
    """
    expr = None
    for threshold, label in cuts:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default))
    if null_label is None:
        return F.when(value.isNotNull(), expr)
    return F.when(value.isNull(), F.lit(null_label)).otherwise(expr)
