"""Monthly online price bulletin pages to one record per month.

Each page names the month in its heading (``<h1>... Junio 2024</h1>``), the
monthly rate in its subheading (``<h2>... 5,0%</h2>``) and the yearly and
year-to-date rates as the second and third decimal numbers of its first
paragraph.  Records are appended to the stored table only for months it does
not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.parsing import MONTH_NAMES_ES, parse_month_es, parse_number_es
from statpanel.functions.text import decode_entities, extract_es_numbers, strip_tags, trim_all
from statpanel.operators.loads import new_keys
from statpanel.session import folder_exists, input_state_dir
from statpanel.sources.html import visible_html
from statpanel.sources.tables import read_table

RECORD_COLUMNS = ["period", "monthly_rate", "yoy_rate", "ytd_rate", "page_id"]
_MONTH_YEAR = r"(?i)(" + "|".join(MONTH_NAMES_ES) + r")\s+(?:de\s+|del\s+)?(\d{4})"


def _element_text(html, tag: str):
    inner = F.regexp_extract(html, rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>", 1)
    return trim_all(decode_entities(strip_tags(inner)))


def bulletin_records(pages: DataFrame) -> DataFrame:
    """One record per page: month from the heading, monthly rate (percent)
    from the subheading, yearly and year-to-date rates from the paragraph."""
    html = visible_html("html")
    h1, h2, p = _element_text(html, "h1"), _element_text(html, "h2"), _element_text(html, "p")
    month_text = F.concat_ws(" ", F.regexp_extract(h1, _MONTH_YEAR, 1),
                             F.regexp_extract(h1, _MONTH_YEAR, 2))
    rate_text = F.regexp_extract(h2, r"(-?[\d.]+(?:,\d+)?)\s*%", 1)
    numbers = extract_es_numbers(p)
    return pages.select(parse_month_es(month_text).alias("period"),
                        parse_number_es(rate_text).alias("monthly_rate"),
                        F.get(numbers, 1).alias("yoy_rate"), F.get(numbers, 2).alias("ytd_rate"),
                        "page_id")


def latest_page_per_month(records: DataFrame) -> DataFrame:
    """A month published twice keeps the page with the greatest id."""
    from statpanel.operators.loads import latest_per_key
    return latest_per_key(records.where(F.col("period").isNotNull()), ["period"], ["page_id"],
                          ["monthly_rate", "yoy_rate", "ytd_rate"]).select(*RECORD_COLUMNS)


ARTICLE = r"(?is)<article\b.*?</article\s*>"


def site_records(pages: DataFrame) -> DataFrame:
    """One record per site and month from all articles of all fetched pages.

    Older articles fill months that were never fetched on their own; of
    several readings of a month the one fetched last counts.
    """
    articles = pages.select("url", "fetched_at", F.col("page_id").alias("page"), F.explode(
        F.regexp_extract_all(visible_html("html"), F.lit(ARTICLE), 0)).alias("html"))
    read = bulletin_records(articles.withColumn("page_id", F.struct("url", "fetched_at", "page")))
    return (read.where(F.col("period").isNotNull()).groupBy(F.col("page_id.url").alias("url"), "period")
            .agg(F.max(F.struct("page_id.fetched_at", "page_id.page", "monthly_rate", "yoy_rate", "ytd_rate")).alias("r"))
            .select("url", "period", "r.monthly_rate", "r.yoy_rate", "r.ytd_rate", F.col("r.page").alias("page_id")))


def online_cpi_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price bulletins of all sites as monthly records.  Each run appends the
    months that the stored table lacks; stored months stay as they are."""
    path = input_state_dir(spark, "online_cpi_pages", base_dir)
    records = site_records(read_table(spark, base_dir, "bulletin_pages"))
    if folder_exists(spark, path):
        records = new_keys(records, spark.read.parquet(path), ["url", "period"])
    records.write.mode("append").parquet(path)
    return spark.read.parquet(path)
