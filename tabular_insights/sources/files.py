"""Text file sources and sinks: Latin-1 CSV exports and JSON lines.

CSV is read with the declared schema, quoted multi-line fields and
FAILFAST parsing, so a line whose field count disagrees with the header
stops the job with that record in the message instead of being dropped.
Writers bound the rows per file and write a header into every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    # Leading and trailing spaces are data (the writer trims them by default).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: An unquoted empty field is null and a quoted one an empty string; the null
#: mark for reading must therefore be a value that no field holds.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000", "emptyValue": ""}


def write_csv(
    df: DataFrame,
    path: str,
    max_rows: int = 1000,
    encoding: str = "UTF-8",
    compression: str | None = None,
) -> None:
    """Write ``df`` as CSV files of at most ``max_rows`` data rows, each
    with a header; characters outside ``encoding`` are written as '?'."""
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    w = df.write.mode("errorifexists").options(**CSV_OPTIONS).option("encoding", encoding)
    w = w.option("maxRecordsPerFile", max_rows)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV with a header into ``schema``; malformed lines raise."""
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


def read_latin1_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, path, schema, encoding="ISO-8859-1")


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row; nulls are omitted and read back as null."""
    df.write.mode("errorifexists").option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("allowNonNumericNumbers", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )
