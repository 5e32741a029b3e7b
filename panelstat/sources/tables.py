"""Reading the raw Parquet tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstat.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lies below ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables use their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later questions reuse
    the stored result instead of recomputing it, and survive executor loss.
    An existing ``path`` is an error; nothing is overwritten.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
