"""Explicit schemas of the raw inputs and readers for them.

Every reader passes a schema, so a drifting file fails loudly instead of
silently changing column types, and Parquet column pruning and filter
pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from statpanel.session import table_file

S, I, L, D, DT, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                         T.DateType(), T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "geo": _schema(("province_id", I), ("province_name", S), ("region_id", I),
                   ("region_name", S)),
    "cpi_hierarchy": _schema(("subdivision_id", I), ("division_id", I), ("category_id", I),
                             ("name", S), ("is_headline", B)),
    "forecast_rows": _schema(("vintage", DT), ("variable", S), ("reference", S), ("period", DT),
                             ("period_label", S), ("median", D), ("mean", D),
                             ("respondents", I), ("file_row", I)),
    "departments": _schema(("department_id", L), ("department_name", S), ("province_id", I),
                           ("province_name", S)),
    "dept_jobs": _schema(("source_file", S), ("period", DT), ("department_id", L),
                         ("province_id", I), ("sector_code", S), ("jobs", L),
                         ("mean_wage", D)),
    "cpi_values": _schema(("period", DT), ("area_id", L), ("region_id", I),
                          ("subdivision_id", I), ("value", D), ("release_date", DT),
                          ("loaded_at", TS)),
    "sheet_cells": _schema(("doc_id", S), ("sheet", I), ("row", I), ("col", I), ("text", S)),
    "fx_quotes": _schema(("series", S), ("day", DT), ("buy", D), ("sell", D), ("source", S),
                         ("scraped_at", TS)),
    "report_cells": _schema(("doc_id", S), ("sheet", I), ("row", I), ("col", I), ("text", S)),
    "living_columns": _schema(("sheet", S), ("position", I), ("name", S), ("kind", S)),
    "living_rows": _schema(("doc_id", S), ("sheet", S), ("row_no", I), ("cells", T.ArrayType(S))),
    "survey_rows": _schema(("doc_id", S), ("row_no", I), ("cells", T.ArrayType(S))),
    "registry_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "budget_texts": _schema(("doc_id", S), ("text", S)),
    "bulletin_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "fuel_rows": _schema(("year", I), ("month", I), ("company", S), ("channel", S), ("product", S),
                         ("province", S), ("unit", S), ("quantity", D)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_file(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a file stream with its declared schema.

    The table may be one landed file or a folder of landed files; new files
    are picked up by later micro-batches.
    """
    import os

    path = table_file(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    # A single landed file: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def read_csv_extracts(spark: SparkSession, path: str, schema: T.StructType,
                      sep: str = ",", null_value: str = "NA",
                      date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read header CSV extracts (one file per month) with an explicit schema.

    ``null_value`` marks missing cells (``NA`` in the published files); a
    trailing unnamed column from a final separator is dropped because the
    schema names only the real columns.  The file name is kept as
    ``source_file`` when the schema has that column and the file lacks it.
    """
    from pyspark.sql import functions as F

    names = [f.name for f in schema.fields]
    file_schema = T.StructType([f for f in schema.fields if f.name != "source_file"])
    df = (spark.read.schema(file_schema)
          .option("header", "true").option("sep", sep)
          .option("nullValue", null_value).option("dateFormat", date_format)
          .option("mode", "PERMISSIVE")
          .csv(path))
    if "source_file" in names:
        df = df.withColumn("source_file",
                           F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))
    return df.select(*names)


def table_scan(spark: SparkSession, source: str, columns: list[str] | None = None,
               predicate: str | None = None, jdbc: dict[str, str] | None = None) -> DataFrame:
    """Read a catalog table or view, or a database table over JDBC.

    ``columns`` prune the read and ``predicate`` (SQL text) filters it; both
    reach the source (Parquet pushdown, or the JDBC query).  For JDBC, pass
    the connection options in ``jdbc`` (url, user, ...) and, for a parallel
    read, ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``.
    """
    if jdbc is None:
        df = spark.table(source)
    else:
        df = spark.read.format("jdbc").options(dbtable=source, **jdbc).load()
    if columns:
        df = df.select(*columns)
    if predicate:
        df = df.where(predicate)
    return df
