"""List filtering, paging and search, over whole tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeline.operators.listing import rows_at


def filter_spec(df: DataFrame, filters: Mapping[str, object], allowed: Iterable[str],
                ranges: Mapping[str, tuple[object, object]] | None = None) -> DataFrame:
    """AND of allow-listed filters: a list means membership, text containing '%' a LIKE pattern ('_'
    matches one character), anything else equality. Blank and unknown filters are ignored; ranges are
    inclusive. Matching is case-sensitive; NULL never matches."""
    allowed = set(allowed)
    cond: Column | None = None

    def add(c: Column) -> None:
        nonlocal cond
        cond = c if cond is None else cond & c

    for name, value in filters.items():
        if name not in allowed or value is None:
            continue
        if isinstance(value, str) and value.strip() == "":
            continue
        if isinstance(value, (list, tuple, set)):
            values = [v for v in value if v is not None]
            if values:
                add(F.col(name).isin(values))
        elif isinstance(value, str) and "%" in value:
            add(F.col(name).like(value))
        else:
            add(F.col(name) == F.lit(value))
    for name, (low, high) in (ranges or {}).items():
        if name not in allowed:
            continue
        if low is not None:
            add(F.col(name) >= F.lit(low))
        if high is not None:
            add(F.col(name) <= F.lit(high))
    return df if cond is None else df.where(F.coalesce(cond, F.lit(False)))


def paginate(df: DataFrame, order: list[Column], page: int, size: int, max_size: int) -> DataFrame:
    """One page of ``df`` in ``order`` (which must be total), with its 1-based position, the total row
    count and the page count (at least 1). Size is clamped to [1, max_size] and the page to the last page.
    The count is one distributed aggregate, and no task sorts more than a range of the list (``rows_at``)."""
    size = max(1, min(int(size), max_size))
    total = df.count()
    pages = max(1, math.ceil(total / size))
    page = min(max(1, int(page)), pages)
    offset = (page - 1) * size
    chunk = rows_at(df, order, offset, size)
    w = Window.orderBy(*order)
    return chunk.select(
        (F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("position"),
        "*",
        F.lit(total).cast("bigint").alias("total_rows"),
        F.lit(pages).cast("bigint").alias("total_pages"),
    )
