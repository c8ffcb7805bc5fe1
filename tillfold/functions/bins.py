"""Right-closed binning: ``(edge[i], edge[i+1]]`` gets ``labels[i]``.

MLlib's ``Bucketizer`` is left-closed, so bins are a plain ``CASE`` chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bins(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed interval holding ``c``; null outside all of them."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
