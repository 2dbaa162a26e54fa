"""Fuel sales by province and month from the published sales rows.

The published file has one row per year, month, product and province label,
with placeholder rows ('S/D', 'no aplica') and a repeated header row
('Provincia').  The job drops them, codes the province labels against the
geography by comparison key (unmatched labels keep a null code), builds the
month date and sums the quantity per month, province and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import name_key
from statpanel.operators.joins import encode_labels
from statpanel.sources.tables import read_table

# Province labels that mark placeholder or header rows, compared by key.
PLACEHOLDER_LABELS = ["S/D", "no aplica", "Provincia"]


def fuel_sales(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """(period, province_id, province, product, quantity) summed per month."""
    skip = [F.lit(x) for x in PLACEHOLDER_LABELS]
    keys = F.array(*[name_key(x) for x in skip])
    kept = rows.where(F.col("province").isNotNull()
                      & ~F.array_contains(keys, name_key(F.col("province"))))
    coded = encode_labels(kept, "province", F.broadcast(geo), "province_name", "province_id")
    dated = coded.withColumn("period", F.make_date(F.col("year"), F.col("month"), F.lit(1)))
    return dated.groupBy("period", "province_id", "province", "product").agg(
        F.sum("quantity").alias("quantity"))


def fuel_sales_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel sold per month, province and product, in the product's own unit.

    Spellings of one province are summed together under its code; returns
    (negative rows) lower the sum, and labels of no province keep a null code.
    """
    geo = read_table(spark, base_dir, "geo")
    names = F.broadcast(geo.select("province_id", "province_name").distinct())
    rows = read_table(spark, base_dir, "fuel_rows")
    measured = rows.withColumn("product", F.struct("product", "unit"))
    sold = fuel_sales(measured, geo).join(names, "province_id", "left")
    return (sold.groupBy("period", "province_id", F.coalesce("province_name", "province").alias("province"),
                         F.col("product.product").alias("product"), F.col("product.unit").alias("unit"))
            .agg(F.sum("quantity").alias("quantity")))
