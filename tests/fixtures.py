"""A small hand-built panel and country table with known answers.

The rows are made up for the tests.  They exercise the profile rules: a year
before the window, a NULL code, excluded id and code, ids without a partner,
a NULL measure that removes a year from the total, all-NULL measures, and
ties in GDP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

N = None

ENERGY_ROWS = [
    (1, "AAA", 1999, 99.0, 99.0, 99.0, 99.0, 99.0),
    (1, "AAA", 2000, 2.0, 10.0, 4.0, 2.0, 3.0),
    (1, "AAA", 2001, 4.0, 20.0, 6.0, 4.0, 5.0),
    (2, "BBB", 2000, 0.0, 8.0, 0.0, 2.0, 0.0),
    (2, "BBB", 2021, 0.0, 12.0, N, 4.0, 0.0),
    (3, "CCC", 2005, 2.0, 0.0, 3.0, 0.0, 2.0),
    (4, "DDD", 2005, 1.0, 1.0, 1.0, 1.0, 1.0),
    (5, "EEE", 2005, N, 6.0, 2.0, 0.0, 0.0),
    (6, "FFF", 2005, N, N, N, N, N),
    (7, "GGG", 2005, 0.0, 3.0, 0.0, 0.0, 2.0),
    (8, "HHH", 2005, 0.0, 0.5, 0.0, 0.0, 0.0),
    (9, N, 2005, 5.0, 5.0, 5.0, 5.0, 5.0),
    (10, "VIR", 2005, 5.0, 5.0, 5.0, 5.0, 5.0),
    (11, "KKK", 2005, 5.0, 5.0, 5.0, 5.0, 5.0),
    (224, "ZZZ", 2005, 5.0, 5.0, 5.0, 5.0, 5.0),
]

COUNTRY_ROWS = [
    (1, "Alfa", "R1", 50000),
    (2, "Bravo", "R1", 30000),
    (3, "Charlie", "R2", 30000),
    (4, "Delta", "R2", 20000),
    (5, "Echo", "R1", 10000),
    (6, "Foxtrot", "R2", 5000),
    (7, "Golf", "R1", 2000),
    (8, "Hotel", "R2", 1000),
    (9, "India", "R1", 900),
    (10, "Juliett", "R2", 800),
    (12, "Lima", "R1", 700),
    (224, "Zulu", "R2", 600),
]

ENERGY_TYPE = T.StructType(
    [
        T.StructField("country_id", T.LongType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("biofuel_electricity", T.DoubleType()),
        T.StructField("hydro_electricity", T.DoubleType()),
        T.StructField("nuclear_electricity", T.DoubleType()),
        T.StructField("solar_electricity", T.DoubleType()),
        T.StructField("wind_electricity", T.DoubleType()),
    ]
)
COUNTRY_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("gdp_per_capita", T.IntegerType()),
    ]
)


def golden_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return (
        spark.createDataFrame(ENERGY_ROWS, ENERGY_TYPE),
        spark.createDataFrame(COUNTRY_ROWS, COUNTRY_TYPE),
    )


def golden_profile(spark: SparkSession) -> DataFrame:
    from panelstat.operators.prepare import entity_profile

    energy, country = golden_tables(spark)
    return entity_profile(energy, country)
