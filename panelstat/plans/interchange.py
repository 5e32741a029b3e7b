"""Exchanging tables as semicolon-delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstat.session import new_run_folder
from panelstat.sources.delimited import roundtrip
from panelstat.sources.tables import read_table


def country_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the country table as ';'-delimited text to a new folder and import it back."""
    country = read_table(spark, folder, "country")
    return roundtrip(country, f"{new_run_folder(spark, 'country_csv')}/country")


# Reference SQL: the round trip returns the country table unchanged.
COUNTRY_CSV_ROUNDTRIP_SQL = "SELECT * FROM country"
