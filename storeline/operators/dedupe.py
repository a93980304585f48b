"""Newest row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions import latest_row


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keeps one row per ``keys`` (NULL key parts form their own keys): the greatest by ``order`` and then
    by the remaining columns in table order, NULL counting as smallest. Exact copies count once.

    Runs as one aggregate of a struct, which Spark combines on the map side, so a key holding a large
    share of the rows is reduced before the shuffle rather than sorted in one task."""
    rest = [c for c in df.columns if c not in set(keys) | set(order)]
    picked = df.groupBy(*keys).agg(latest_row([F.col(c) for c in order], rest).alias("_r"))
    named = {**{c: F.col(f"_r._o{i}") for i, c in enumerate(order)}, **{c: F.col(f"_r.{c}") for c in rest}}
    return picked.select(*[F.col(c) if c in keys else named[c].alias(c) for c in df.columns])
