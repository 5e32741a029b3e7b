"""Declared schemas of the raw tables.

Reading with a declared schema skips inference (an extra pass over the data)
and fixes the types the statistics rely on.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five renewable sources, in the panel's column order.
RENEWABLE_SOURCES = ("biofuel", "hydro", "nuclear", "solar", "wind")
RENEWABLE_MEASURES = tuple(f"{s}_electricity" for s in RENEWABLE_SOURCES)

ENERGY_SCHEMA = StructType(
    [
        StructField("country_id", LongType()),
        StructField("country", StringType()),
        StructField("iso_code", StringType()),
        StructField("ano", IntegerType()),
        StructField("population", LongType()),
        StructField("gdp", DoubleType()),
        StructField("biofuel_electricity", DoubleType()),
        StructField("hydro_electricity", DoubleType()),
        StructField("nuclear_electricity", DoubleType()),
        StructField("solar_electricity", DoubleType()),
        StructField("wind_electricity", DoubleType()),
        StructField("coal_electricity", DoubleType()),
        StructField("gas_electricity", DoubleType()),
        StructField("oil_electricity", DoubleType()),
        StructField("electricity_generation", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)

COUNTRY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("country_name", StringType()),
        StructField("region", StringType()),
        StructField("population", LongType()),
        StructField("area_sq_mi", LongType()),
        StructField("pop_density", StringType()),
        StructField("gdp_per_capita", IntegerType()),
        StructField("literacy_pct", StringType()),
    ]
)

MAP_REGIONS_SCHEMA = StructType(
    [
        StructField("su_a3", StringType()),
        StructField("name", StringType()),
        StructField("continent", StringType()),
        StructField("pop_est", LongType()),
        StructField("geometry", StringType()),
    ]
)


# The current-reports table: the panel's columns plus the number of deliveries per key.
CURRENT_REPORTS_SCHEMA = StructType(list(ENERGY_SCHEMA.fields) + [StructField("n_deliveries", LongType())])

SCHEMAS = {
    "energy": ENERGY_SCHEMA,
    "country": COUNTRY_SCHEMA,
    "map_regions": MAP_REGIONS_SCHEMA,
}
