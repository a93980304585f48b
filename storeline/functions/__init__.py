"""Column expressions shared by the operators."""

from storeline.functions.expressions import (
    EXACT_JSON,
    asc_nulls_last_key,
    blank_to_null,
    bool_to_int,
    col_or_name,
    desc_nulls_last_key,
    first_row,
    latest_row,
    money,
    norm_text,
    ordered_reasons,
    stable_id,
    title_first,
)

__all__ = [
    "EXACT_JSON",
    "asc_nulls_last_key",
    "blank_to_null",
    "bool_to_int",
    "col_or_name",
    "desc_nulls_last_key",
    "first_row",
    "latest_row",
    "money",
    "norm_text",
    "ordered_reasons",
    "stable_id",
    "title_first",
]
