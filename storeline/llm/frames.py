"""Helpers to run numpy code over the texts of a DataFrame, a slice of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeline.llm.words import slices


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """``frame`` less the columns that a result is about to add (names compare without case, as in Spark)."""
    taken = {n.lower() for n in names}
    return frame.select(*[column(c) for c in frame.columns if c.lower() not in taken])


def set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """``docs`` with the columns ``used`` as they are and all others packed into one, ``others``, where no operator can
    replace them. ``unpacked`` brings them back."""
    rest = [column(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest or [F.lit(None).alias("none")]).alias("others"))


def unpacked(found: DataFrame, columns: list[str], used: list[str]) -> list[Column]:
    """The original ``columns`` of rows that come from ``set_aside``."""
    return [found[c] if c in used else found["others"].getField(c).alias(c) for c in columns]


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores after it as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_text_columns(
    docs: DataFrame,
    added: str,
    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    text: str = "text",
) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string) computed from its ``text`` column, without a shuffle.

    Each task calls ``prepare`` once and the function that it returns for every slice of texts. Columns of
    ``docs`` that have the name of an added one give way to it.
    """
    fields = StructType.fromDDL(added)
    kept = docs if text in fields.names else without(docs, fields.names)
    schema = StructType([f for f in kept.schema.fields if f.name not in fields.names] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text):
                columns = {n: c for n, c in zip(part.schema.names, part.columns) if n not in fields.names}
                columns.update(zip(fields.names, compute(part.column(text))))
                yield pa.RecordBatch.from_pydict(columns)

    return kept.mapInArrow(run, schema)
