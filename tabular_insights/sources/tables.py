"""Declared schemas of the input tables and a strict Parquet reader.

Reading with a declared schema keeps types stable from file to file and
lets the scan prune columns; a file whose schema disagrees is rejected
before any work starts rather than being coerced silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "markets": _schema(
        ("market_id", T.IntegerType()),
        ("market_code", T.StringType()),
        ("market_name", T.StringType()),
        ("region", T.StringType()),
        ("opened_on", T.DateType()),
        ("closed_on", T.DateType()),
    ),
    "prospects": _schema(
        ("prospect_id", T.LongType()),
        ("account_code", T.StringType()),
        ("market_id", T.IntegerType()),
        ("segment", T.StringType()),
        ("source_type", T.StringType()),
        ("trial_request", T.BooleanType()),
        ("nb_sales_activities", T.IntegerType()),
        ("nb_contacts", T.IntegerType()),
        ("demo_requests", T.IntegerType()),
        ("nb_employees", T.IntegerType()),
        ("annual_revenue", T.DoubleType()),
        ("created_at", _NTZ),
        ("notes", T.StringType()),
        ("converted", T.IntegerType()),
    ),
    "prospect_changes": _schema(
        ("change_id", T.LongType()),
        ("prospect_id", T.LongType()),
        ("op", T.StringType()),
        ("changed_at", _NTZ),
        ("received_at", _NTZ),
        ("segment", T.StringType()),
        ("nb_contacts", T.IntegerType()),
        ("demo_requests", T.IntegerType()),
        ("converted", T.IntegerType()),
    ),
    "study_records": _schema(
        ("record_id", T.LongType()),
        ("cohort", T.StringType()),
        ("treated", T.BooleanType()),
        ("outcome", T.DoubleType()),
        ("w0", T.DoubleType()),
        ("w1", T.DoubleType()),
        ("s", T.BooleanType()),
        ("enrolled_at", _NTZ),
    ),
    "media_spend": _schema(
        ("spend_id", T.LongType()),
        ("week_start", T.DateType()),
        ("geo_code", T.StringType()),
        ("market_id", T.IntegerType()),
        ("channel", T.StringType()),
        ("spend", T.DoubleType()),
        ("impressions", T.LongType()),
        ("loaded_at", _NTZ),
    ),
    "geo_outcomes": _schema(
        ("outcome_id", T.LongType()),
        ("week_start", T.DateType()),
        ("geo_code", T.StringType()),
        ("market_id", T.IntegerType()),
        ("sales", T.DoubleType()),
        ("price_index", T.DoubleType()),
        ("promo", T.BooleanType()),
    ),
    "subscriber_facts": _schema(
        ("fact_id", T.LongType()),
        ("period", T.DateType()),
        ("account_id", T.LongType()),
        ("market_id", T.IntegerType()),
        ("product", T.StringType()),
        ("beginning_balance", T.DoubleType()),
        ("gross_connects", T.DoubleType()),
        ("disconnects_voluntary", T.DoubleType()),
        ("disconnects_involuntary", T.DoubleType()),
        ("ending_balance", T.DoubleType()),
        ("recorded_at", _NTZ),
    ),
}


class SchemaMismatch(ValueError):
    """A file's schema differs from the declared one."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read ``name`` from ``base_dir`` with its declared schema.

    With ``strict`` the file footer is checked first (metadata only, no
    data scan) and a mismatch raises :class:`SchemaMismatch`.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)
