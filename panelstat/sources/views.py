"""Named relations: register DataFrames as views and query them with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, sql: str, views: Mapping[str, DataFrame],
                args: Mapping[str, object] | None = None) -> DataFrame:
    """Register each DataFrame under its name as a temporary view and run ``sql`` over them.

    Computed values go in as named parameters (``:name`` markers in ``sql``), not
    by formatting them into the text, so Spark binds them as typed literals.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)
