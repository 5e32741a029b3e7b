"""Delimited text in and out, and ingest with a quarantine for bad lines."""

from datetime import datetime, timezone

from pyspark.sql import Observation
from pyspark.sql import types as T

from panelstat.session import new_run_folder
from panelstat.sources.delimited import ingest_delimited, read_delimited, read_with_quarantine, roundtrip, write_delimited
from panelstat.sources.schemas import COUNTRY_SCHEMA, ENERGY_SCHEMA
from panelstat.sources.tables import read_table

# Made-up rows with the values a careless export would damage.
ODD_COUNTRY_ROWS = [
    (1, "  Alfa ", "NORTH   ", 10, 5, "103,4", 100, "99,0"),
    (2, "Bravo;Ltd", "SOUTH", None, None, None, None, None),
    (3, 'Quote "q" name', "", 1, 1, "", 200, ","),
    (4, "Çàfé Øre", "ÉST", 2, 2, "1,5", 300, "50,5"),
    (4, "Çàfé Øre", "ÉST", 2, 2, "1,5", 300, "50,5"),
    (5, "a\nb", "c\r\nd\r", 1, 1, "\n", 400, '"\n"'),
    (6, "C:\\new\\\\", "\\", 1, 1, "\\\n", 500, '\\";\\b'),
]


def test_roundtrip_keeps_every_value(spark):
    df = spark.createDataFrame(ODD_COUNTRY_ROWS, COUNTRY_SCHEMA)
    back = roundtrip(df, f"{new_run_folder(spark, 'test-csv')}/country")
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_every_row_is_one_line(spark):
    folder = f"{new_run_folder(spark, 'test-lines')}/country"
    write_delimited(spark.createDataFrame(ODD_COUNTRY_ROWS, COUNTRY_SCHEMA).coalesce(1), folder)
    assert spark.read.text(folder).count() == 1 + len(ODD_COUNTRY_ROWS)


def test_ingest_keeps_line_breaks(spark):
    folder = new_run_folder(spark, "test-ingest-lines")
    df = spark.createDataFrame(ODD_COUNTRY_ROWS, COUNTRY_SCHEMA)
    write_delimited(df, f"{folder}/raw")
    table = ingest_delimited(spark, f"{folder}/raw", COUNTRY_SCHEMA, f"{folder}/table", f"{folder}/bad")
    assert sorted(table.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert spark.read.text(f"{folder}/bad").count() == 0


def test_roundtrip_odd_tables(spark, data_root):
    country = read_table(spark, f"{data_root}/odd", "country")
    back = roundtrip(country, f"{new_run_folder(spark, 'test-csv-odd')}/country")
    assert back.exceptAll(country).count() == 0 and country.exceptAll(back).count() == 0


def test_ingest_quarantines_bad_lines(spark):
    folder = new_run_folder(spark, "test-ingest")
    ts = datetime(2020, 5, 1, 12, 30, 15, 123456, tzinfo=timezone.utc)
    rows = [(1, "A ", "AAA", 2001, 5, float("nan"), 1.5, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2.5, ts)]
    df = spark.createDataFrame(rows, ENERGY_SCHEMA)
    write_delimited(df, f"{folder}/raw")
    # One made-up damaged line in a second file: a word where a year belongs.
    spark.createDataFrame([("country_id;country;iso_code;ano",), ("2;B;BBB;not-a-year",)], "value string") \
        .coalesce(1).write.text(f"{folder}/raw/extra")
    table = ingest_delimited(spark, f"{folder}/raw/*", ENERGY_SCHEMA, f"{folder}/table", f"{folder}/bad")
    got = table.collect()
    assert len(got) == 1 and got[0]["country"] == "A " and got[0]["loaded_at"].microsecond == 123456
    bad = spark.read.text(f"{folder}/bad").collect()
    assert [r["value"] for r in bad] == ["2;B;BBB;not-a-year"]


def test_only_files_with_bad_lines_are_noted_for_the_quarantine(spark):
    folder = new_run_folder(spark, "test-ingest-noted")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    # Made-up files: one in order, one with two damaged lines and a row without values, one with a header alone.
    for name, lines in {"good": ["1;x", "2;"], "bad é %20": ["3;y", "word;z", "4", ";"], "empty": []}.items():
        spark.createDataFrame([(line,) for line in ["a;b", *lines]], "value string").coalesce(1).write.text(f"{folder}/raw/{name}")
    noted = Observation()
    rows, _ = read_with_quarantine(spark, f"{folder}/raw/*", schema, noted=noted)
    assert sorted(rows.collect(), key=repr) == sorted([(1, "x"), (2, None), (3, "y"), (None, None)], key=repr)
    assert len(noted.get["files"]) == 1 and "/bad" in noted.get["files"][0]
    table = ingest_delimited(spark, f"{folder}/raw/*", schema, f"{folder}/table", f"{folder}/bad")
    assert table.count() == 4
    assert sorted(r["value"] for r in spark.read.text(f"{folder}/bad").collect()) == ["4", "word;z"]
    table = ingest_delimited(spark, f"{folder}/raw/empty", schema, f"{folder}/table-2", f"{folder}/bad-2")
    assert table.count() == 0 and spark.read.text(f"{folder}/bad-2").count() == 0


def test_odd_energy_ingest_roundtrip(spark, data_root):
    energy = read_table(spark, f"{data_root}/odd", "energy")
    folder = new_run_folder(spark, "test-ingest-odd")
    write_delimited(energy, f"{folder}/raw")
    table = ingest_delimited(spark, f"{folder}/raw", ENERGY_SCHEMA, f"{folder}/table", f"{folder}/bad")
    assert table.count() == energy.count()
    assert table.exceptAll(energy).count() == 0 and energy.exceptAll(table).count() == 0
    assert spark.read.text(f"{folder}/bad").count() == 0


def test_read_without_schema_infers(spark):
    folder = new_run_folder(spark, "test-infer")
    df = spark.createDataFrame([(1, "x")], T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]))
    write_delimited(df, folder)
    assert read_delimited(spark, folder, infer=True).collect()[0]["a"] == 1
