"""Column expressions shared by the operators.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "EXACT_JSON",
    "col_or_name",
    "norm_text",
    "title_first",
    "blank_to_null",
    "stable_id",
    "asc_nulls_last_key",
    "desc_nulls_last_key",
    "latest_row",
    "first_row",
    "bool_to_int",
    "ordered_reasons",
    "money",
]


# Row text that keeps NULLs and microseconds.
EXACT_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text, for matching status and type variants."""
    return F.lower(F.trim(col_or_name(c)))


def title_first(c: Column | str) -> Column:
    """Trimmed text with only its first letter upper-case: ' east' and 'EAST' become 'East'."""
    t = F.trim(col_or_name(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when empty or only spaces."""
    t = F.trim(col_or_name(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def stable_id(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined with '-', NULL parts as ''."""
    return F.md5(F.concat_ws("-", *[F.coalesce(col_or_name(p).cast("string"), F.lit("")) for p in parts]))


def asc_nulls_last_key(*cols: Column | str) -> list[Column]:
    """Struct fields that order ascending with NULLs last under the natural struct ordering."""
    out: list[Column] = []
    for c in cols:
        c = col_or_name(c)
        out += [c.isNull(), c]
    return out


def desc_nulls_last_key(c: Column | str) -> list[Column]:
    """Struct fields that order a numeric column descending with NULLs last (for ``min`` of a struct)."""
    c = col_or_name(c)
    return [c.isNull(), -c]


def latest_row(order_fields: list[Column], value_fields: list[str]) -> Column:
    """Aggregate picking, per group, the row greatest by ``order_fields`` (then by the values themselves,
    so ties resolve deterministically). Runs as a partial (map-side) aggregate, so hot groups shrink
    before the shuffle."""
    names = [f"_o{i}" for i in range(len(order_fields))]
    return F.max(F.struct(*[c.alias(n) for c, n in zip(order_fields, names)], *[F.col(v) for v in value_fields]))


def first_row(order_fields: list[Column], value_fields: list[str]) -> Column:
    """Like ``latest_row`` but the smallest row by ``order_fields``."""
    names = [f"_o{i}" for i in range(len(order_fields))]
    return F.min(F.struct(*[c.alias(n) for c, n in zip(order_fields, names)], *[F.col(v) for v in value_fields]))


def bool_to_int(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def ordered_reasons(*rules: tuple[str, Column]) -> Column:
    """Array of the names whose condition holds, in the given order (NULL conditions count as false)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


def money(c: Column, precision: int = 38) -> Column:
    return c.cast(f"decimal({precision},2)")
