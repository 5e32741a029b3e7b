"""Delimited text: the form in which the raw tables arrive and are exchanged.

Writing and reading use the same options, chosen so that every value survives
a round trip: leading and trailing spaces are kept, NULL is an empty unquoted
field while an empty string is quoted, timestamps keep microseconds and their
offset, and NaN stays NaN.  Within texts, line breaks and backslashes are written
as ``\\n``, ``\\r`` and ``\\b``, so a row is always one line and large files can be
split between tasks.  Reading always uses a declared schema (no
inference pass); lines that do not parse go to a quarantine folder as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"
# How texts spell these characters. None stands for itself, so replacing the pairs in reverse restores a text.
ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}


def _options(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    }


def _write_options(sep: str) -> dict[str, str]:
    # NULL is written as an empty unquoted field, an empty string as "".
    return {**_options(sep), "nullValue": ""}


def _read_options(sep: str) -> dict[str, str]:
    # An empty unquoted field already reads as NULL and "" as an empty string, as long as
    # no token equals nullValue; a line break never occurs inside a single-line token.
    return {**_options(sep), "nullValue": "\n"}


def _replace_in_texts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    def replaced(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            for old, new in pairs:
                column = F.replace(column, F.lit(old), F.lit(new))
        return column.alias(field.name)

    return df.select(*[replaced(field) for field in df.schema.fields])


def _escaped(df: DataFrame) -> DataFrame:
    return _replace_in_texts(df, list(ESCAPES.items()))


def _restored(df: DataFrame) -> DataFrame:
    return _replace_in_texts(df, [(new, old) for old, new in reversed(ESCAPES.items())])


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write ``df`` as delimited text with a header line of the exact column names."""
    _escaped(df).write.mode("errorifexists").options(**_write_options(sep)).option("quoteAll", "false").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ";",
                   infer: bool = False, escapes: bool = True) -> DataFrame:
    """Read delimited text with a header; with ``schema`` no inference pass is made.

    Set ``escapes`` to False for files from elsewhere whose backslashes stand for themselves.
    """
    reader = spark.read.options(**_read_options(sep)).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", str(infer).lower())
    return _restored(reader.csv(path)) if escapes else reader.csv(path)


def read_with_quarantine(spark: SparkSession, path: str, schema: StructType, sep: str = ";",
                         escapes: bool = True, noted: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """``(rows, bad_lines)``: rows that parse under ``schema``, and the raw text of lines that do not.

    With ``noted``, the first use of the rows notes the ``files`` that have bad lines.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    raw = (
        spark.read.options(**_read_options(sep))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(with_corrupt)
        .csv(path)
    )
    rows = raw
    if noted is not None:
        bad_file = F.when(F.col(CORRUPT).isNotNull(), F.col("_metadata.file_path"))
        rows = raw.observe(noted, F.collect_set(bad_file).alias("files"))
    good = rows.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # The bad-line query references every declared column: the parser only converts the
    # columns a query reads, so both queries must read all of them to agree on which
    # lines are bad (and Spark refuses a query of the corrupt-record column alone).
    every = F.concat_ws(";", *[F.col(f"`{f.name}`").cast("string") for f in schema.fields])
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.coalesce(F.col(CORRUPT), every).alias("value"))
    return (_restored(good) if escapes else good), bad


def ingest_delimited(spark: SparkSession, raw_path: str, schema: StructType, table_path: str,
                     quarantine_path: str, sep: str = ";", escapes: bool = True) -> DataFrame:
    """Ingest delimited text into a Parquet table under ``schema``; unparsable lines are
    written as text to ``quarantine_path``. Returns the written table."""
    noted = Observation()
    good, bad = read_with_quarantine(spark, raw_path, schema, sep, escapes, noted)
    good.write.mode("errorifexists").parquet(table_path)
    # Only files with bad lines are parsed again.
    bad = bad.where(F.col("_metadata.file_path").isin(noted.get["files"]))
    bad.write.mode("errorifexists").text(quarantine_path)
    return spark.read.schema(schema).parquet(table_path)


def roundtrip(df: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Write ``df`` as delimited text to ``path`` and read it back under ``df``'s own schema."""
    write_delimited(df, path, sep)
    return read_delimited(df.sparkSession, path, df.schema, sep)
