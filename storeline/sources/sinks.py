"""Writers for published tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, skip_empty: bool = False, partition_by: list[str] | None = None) -> bool:
    """Writes ``df`` as a Parquet table at ``path``, which must not exist yet (tables are replaced by
    writing a new version elsewhere, never by deleting the old one). With ``skip_empty`` an empty result
    writes nothing. Returns whether a write happened."""
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def json_export(df: DataFrame, path: str) -> None:
    """Publish rows as JSON Lines at a new ``path``, keeping NULL fields as JSON null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def csv_export(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write CSV parts, each with its own header; NULL is empty, quotes are doubled, surrounding spaces
    are kept and timestamps keep their microseconds."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )
