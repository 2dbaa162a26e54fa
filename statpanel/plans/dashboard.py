"""The provincial dashboard: fuel, vehicle registrations and real retail sales
side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.plans.fuel import fuel_sales_by_province
from statpanel.plans.lake import read_cpi_panel
from statpanel.plans.registry import read_province_counts
from statpanel.plans.retail import largest_workbook, read_retail_panel, real_sales
from statpanel.sinks import new_version, write_table

DASHBOARD_START = "2018-12-01"
FIGURES = {"fuel": "double", "cars": "bigint", "motorcycles": "bigint", "real_sales": "double"}


def province_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per province and month since December 2018 that any source has.

    Fuel sums all products.  Real sales sum the province's regions in the retail
    workbook with the longest history and are null when one of them is.  The
    sources meet by month, so a gap in one does not shift its later values.
    """
    key = ["province_id", "period"]
    fuel = fuel_sales_by_province(spark, base_dir).groupBy(*key).agg(F.sum("quantity").alias("fuel"))
    vehicles = read_province_counts(spark, base_dir).groupBy(*key).agg(
        F.max(F.when(F.col("vehicle_type") == 1, F.col("quantity"))).alias("cars"),
        F.max(F.when(F.col("vehicle_type") == 2, F.col("quantity"))).alias("motorcycles")) \
        .where(F.col("cars").isNotNull() | F.col("motorcycles").isNotNull())
    panel = read_retail_panel(spark, base_dir)
    totals = panel.where((F.col("measure") == "total") & (F.col("doc_id") == largest_workbook(panel)))
    retail = real_sales(totals, read_cpi_panel(spark, base_dir)).groupBy(*key).agg(
        F.when(F.count("real_value") == F.count(F.lit(1)), F.sum("real_value")).alias("real_sales"))
    # Every source has one row a key, so one aggregate lines them up.
    rows = fuel.unionByName(vehicles, allowMissingColumns=True).unionByName(retail, allowMissingColumns=True)
    out = rows.where((F.col("province_id") != 1) & (F.col("period") >= F.lit(DASHBOARD_START).cast("date"))) \
        .groupBy(*key).agg(*[F.max(c).cast(t).alias(c) for c, t in FIGURES.items()])
    written = write_table(out, spark, "province_dashboard")
    written.write.json(new_version(spark, "province_dashboard_json"))
    return written
