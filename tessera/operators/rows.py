"""Row selection after an expensive projection.

A ``where`` on columns computed by a projection is pushed below it by the
optimizer, which copies the column expressions into the condition and then
evaluates them twice (for a parser: every regex split once per referenced
field).  Selecting rows inside a generator keeps the projection evaluated once
per row and the filter applied to its results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` for which ``predicate(row_struct)`` is true."""
    packed = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(F.filter(packed, predicate)))
