"""Retail survey and price workbooks: recover panels from decoded cells,
deflate, compare releases and model the sales series.  Also the generic
cell-table jobs (slices, anchors, blocks, headers, transposition, numbers)
run over the same workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.parsing import excel_serial_date, parse_month_es, parse_number_es
from statpanel.functions.text import trim_all
from statpanel.operators import grid
from statpanel.operators.joins import stack_tables
from statpanel.operators.loads import multiset_difference_counts
from statpanel.operators.series import carry_forward, period_changes, zscore_by_group
from statpanel.plans.cpi import deflators_from_panel
from statpanel.plans.jobs import province_monthly
from statpanel.plans.lake import cpi_panel, read_jobs_lake
from statpanel.session import checkpoint_dir
from statpanel.sinks import write_table
from statpanel.sources.tables import read_table

RETAIL_PREFIX = "super-"
PRICES_PREFIX = "precios-"
RETAIL_START = "2017-01-01"
PRICES_START = "2017-06-01"
# Retail survey measures in column order (columns 1 to 12 of each month row).
RETAIL_MEASURES = ["total", "drinks", "groceries", "bakery", "dairy", "meat", "produce",
                   "prepared_food", "cleaning", "clothing", "electronics", "other"]
# Area labels of the retail survey that are not plain province names:
# label -> (province_id, region_id).
RETAIL_AREA_OVERRIDES = {"Total del país": (1, 1), "Partidos del conurbano": (6, 2),
                         "Llanura Grande": (6, 3)}
# Anchor labels of the price workbooks and the region each block belongs to.
PRICE_ANCHORS = {"Región GBA": 2, "Región Pampeana": 3, "Región Noreste": 4,
                 "Región Noroeste": 5, "Región Cuyo": 6, "Región Patagonia": 7}
PANEL_COLUMNS = ["doc_id", "province_id", "region_id", "period", "measure", "value"]
PRICE_COLUMNS = ["doc_id", "region_id", "row", "product", "unit", "period", "price"]


def workbook_cells(spark: SparkSession, base_dir: str, prefix: str,
                   sheet: int | None = None) -> DataFrame:
    cells = read_table(spark, base_dir, "sheet_cells").where(F.col("doc_id").startswith(prefix))
    if sheet is not None:
        cells = cells.where(F.col("sheet") == sheet)
    return cells


# ---------------------------------------------------------------- retail panel

def area_labels(geo: DataFrame) -> DataFrame:
    """Label key (trimmed, lower case, accents kept) -> (province, region)."""
    spark = geo.sparkSession
    overrides = spark.createDataFrame(
        [(k.lower(), p, r) for k, (p, r) in RETAIL_AREA_OVERRIDES.items()],
        "label_key string, province_id int, region_id int")
    plain = (geo.select(F.lower(trim_all("province_name")).alias("label_key"), "province_id",
                        "region_id").distinct()
             .join(overrides.select("label_key"), "label_key", "left_anti"))
    return plain.unionByName(overrides)


def retail_month_rows(cells: DataFrame) -> DataFrame:
    """Month rows of every retail sheet with their area label, the month
    assigned by position (2017-01 for the first row of each block) and their
    texts by column."""
    above = Window.partitionBy(*grid.SHEET).orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    printed = F.col("cells")[F.lit(0)]
    is_label = (F.size("cells") == 1) & printed.isNotNull()
    # Below the header, the nth row has number n + 1 until the first row without cells.
    tagged = grid.row_maps(cells.where(F.col("row") >= 2)).withColumns({
        "printed": printed, "is_label": is_label, "unbroken": F.col("row") == F.count("*").over(above) + 1,
        "label_row": F.last(F.when(is_label, F.col("row")), ignorenulls=True).over(above),
        "label": F.last(F.when(is_label, printed), ignorenulls=True).over(above)})
    months = tagged.where(F.col("unbroken") & ~F.col("is_label") & F.col("label_row").isNotNull())
    return grid.assign_calendar(months, [*grid.SHEET, "label_row"], "row", RETAIL_START) \
        .select(*grid.SHEET, "row", "label_row", "label", "printed", "period", "cells")


def retail_values(months: DataFrame, geo: DataFrame) -> DataFrame:
    """The panel of the month rows whose label names an area."""
    labelled = months.withColumn("label_key", F.lower(trim_all("label"))).join(F.broadcast(area_labels(geo)), "label_key")
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.trim(F.col("cells")[F.lit(i + 1)]).alias("text"))
                         for i, m in enumerate(RETAIL_MEASURES)])
    t = F.col("m.text")
    value = F.when(t == "-", F.lit(0.0)).when(t == "s", F.lit(None).cast("double")).otherwise(parse_number_es(t))
    return labelled.withColumn("m", F.explode(measures)).select(
        "doc_id", F.col("province_id").cast("int"), F.col("region_id").cast("int"), "period", "m.measure", value.alias("value"))


def unmatched_labels(months: DataFrame, geo: DataFrame) -> DataFrame:
    """Labels of month rows that name no area."""
    return months.withColumn("label_key", F.lower(trim_all("label"))) \
        .join(F.broadcast(area_labels(geo)), "label_key", "left_anti").select("doc_id", "sheet", "label_row", "label").distinct()


def retail_panel(cells: DataFrame, geo: DataFrame) -> DataFrame:
    return retail_values(retail_month_rows(cells), geo)


def read_retail_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail_panel(workbook_cells(spark, base_dir, RETAIL_PREFIX, 0),
                        read_table(spark, base_dir, "geo"))


def retail_panel_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recover the monthly retail sales panel by area and measure from every
    retail workbook and write it as a lake table; area labels that match no
    area are written to a report table.  The cells are read once."""
    geo = read_table(spark, base_dir, "geo")
    months = write_table(retail_month_rows(workbook_cells(spark, base_dir, RETAIL_PREFIX, 0)), spark, "retail_month_rows")
    write_table(unmatched_labels(months, geo), spark, "retail_unmatched_labels")
    return write_table(retail_values(months, geo), spark, "retail_panel")


def printed_month_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month rows whose printed label does not parse or disagrees with the
    month assigned by position."""
    months = retail_month_rows(workbook_cells(spark, base_dir, RETAIL_PREFIX, 0))
    out = months.select("doc_id", "row", "printed", F.col("period").alias("assigned_month"),
                        parse_month_es("printed").alias("printed_month"))
    return out.where(F.col("printed_month").isNull()
                     | (F.col("printed_month") != F.col("assigned_month")))


def parse_month_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printed Spanish month labels (column 0, below the header) as month dates."""
    cells = workbook_cells(spark, base_dir, RETAIL_PREFIX) \
        .where((F.col("col") == 0) & (F.col("row") >= 2))
    return cells.select("doc_id", "row", "text", parse_month_es("text").alias("period"))


# ---------------------------------------------------------------- deflation and models

def real_sales(panel: DataFrame, cpi: DataFrame) -> DataFrame:
    d = deflators_from_panel(cpi, panel.select("region_id", "period").distinct())
    j = panel.where(F.col("province_id") != 1).join(d, ["region_id", "period", "measure"], "left")
    real = F.when(F.col("deflator") != 0, F.col("value") / (F.col("deflator") / 100.0))
    return j.select(*PANEL_COLUMNS, "deflator", real.alias("real_value"))


def real_retail_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail sales at constant prices (national rows excluded), written as a mart."""
    panel = read_retail_panel(spark, base_dir)
    cpi = cpi_panel(read_table(spark, base_dir, "cpi_values"),
                    read_table(spark, base_dir, "cpi_hierarchy"))
    return write_table(real_sales(panel, cpi), spark, "real_retail_sales")


def pair_moments(columns: list[str]):
    """Reduce Arrow batches of double columns to one row per pair of columns: over
    the rows that have both, their number, means and centred products."""
    import numpy as np
    import pyarrow as pa

    first, second = np.triu_indices(len(columns), 1)

    def rows(batches):
        for batch in batches:
            values = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in columns], 1)
            there = ~np.isnan(values)
            centre = np.where(there, values, 0.0).sum(0) / np.maximum(there.sum(0), 1)
            x, there = np.where(there, values - centre, 0.0), there.astype(float)
            n, total, square, product = there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
            count = np.maximum(n, 1)
            mean = total / count
            parts = {"n": n, "mean_a": mean + centre[:, None], "mean_b": mean.T + centre, "aa": square - total * mean,
                     "bb": (square - total * mean).T, "ab": product - total * mean.T}
            yield pa.RecordBatch.from_pydict({"measure_a": [columns[i] for i in first], "measure_b": [columns[i] for i in second],
                                              **{name: part[first, second] for name, part in parts.items()}})
    return rows


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """(measure_a, measure_b, n, correlation) of every pair of ``columns`` over
    the rows that have both values; null for fewer than two rows or without spread.

    Tasks reduce their rows to centred products; only these are shuffled and merged.
    """
    columns = sorted(columns)
    every = df.sparkSession.createDataFrame([(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]],
                                            "measure_a string, measure_b string")
    parts = df.select(*(F.col(c).cast("double") for c in columns)).mapInArrow(
        pair_moments(columns), """measure_a string, measure_b string, n double, mean_a double, mean_b double,
        aa double, bb double, ab double""").where("n > 0")
    pair = Window.partitionBy("measure_a", "measure_b")
    for c in ("mean_a", "mean_b"):  # from here on the distance to the mean over all parts
        parts = parts.withColumn(c, F.col(c) - F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair))
    merged = lambda product, x, y: F.sum(F.col(product) + F.col("n") * F.col(x) * F.col(y)).alias(product)
    found = parts.groupBy("measure_a", "measure_b").agg(
        F.sum("n").alias("n"), merged("aa", "mean_a", "mean_a"), merged("bb", "mean_b", "mean_b"), merged("ab", "mean_a", "mean_b"))
    usable = (F.col("n") >= 2) & (F.col("aa") > 0) & (F.col("bb") > 0)
    return every.join(found, ["measure_a", "measure_b"], "left").select(
        "measure_a", "measure_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(usable, F.col("ab") / F.sqrt(F.col("aa")) / F.sqrt(F.col("bb"))).alias("correlation"))


def retail_sales_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of retail measures over all areas and
    months (national rows excluded), on pairwise-complete observations."""
    panel = read_retail_panel(spark, base_dir).where(F.col("province_id") != 1)
    wide = panel.groupBy("doc_id", "province_id", "region_id", "period").pivot("measure", RETAIL_MEASURES).agg(F.first("value"))
    return pairwise_correlation(wide, RETAIL_MEASURES)


def ols_no_intercept(df: DataFrame, keys: list[str], order_col: str, y: str, xs: list[str]) -> DataFrame:
    """Least squares of ``y`` on ``xs`` without intercept, one fit per key.

    Published sales series are close to collinear, and the normal equations
    would square that, so each regressor is made orthogonal to the ones before
    it (twice, which removes what rounding leaves), and the coefficients follow from
    the last to the first.  A series is an array of its complete months.
    ``n`` counts them; coefficients and the uncentred R^2 (1 - RSS / sum y^2) are
    null when n < number of regressors or the regressors are dependent.
    """
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda total, x: total + x)

    def less(a: Column, factor: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda u, v: u - factor * v)

    complete = df.dropna(subset=[y, *xs])
    months = F.sort_array(F.collect_list(F.struct(order_col, *(F.col(c).cast("double").alias(c) for c in [y, *xs]))))
    fits = complete.groupBy(*keys).agg(months.alias("months")).select(
        *keys, F.size("months").cast("bigint").alias("n"), *(F.col(f"months.{c}").alias(c) for c in [y, *xs]))
    fits = fits.withColumns({"__rest": F.col(y), "__full": F.col("n") >= len(xs)})
    for j, x in enumerate(xs):
        fits = fits.withColumns({f"__q{j}": F.col(x), f"__size{j}": F.sqrt(dot(F.col(x), F.col(x)))})
        fits = fits.withColumns({f"__r{i}{j}": F.lit(0.0) for i in range(j)})
        for i in [*range(j)] * 2:
            q, own = F.col(f"__q{i}"), F.col(f"__q{j}")
            fits = fits.withColumn("__part", dot(q, own))
            fits = fits.withColumns({f"__r{i}{j}": F.col(f"__r{i}{j}") + F.col("__part"), f"__q{j}": less(own, F.col("__part"), q)})
        own = F.col(f"__q{j}")
        fits = fits.withColumn(f"__r{j}{j}", F.sqrt(dot(own, own)))
        # What rounding alone would leave of a dependent regressor.
        apart = F.col(f"__r{j}{j}") > F.col(f"__size{j}") * F.greatest("n", F.lit(len(xs))) * 2.0 ** -52
        size = F.col(f"__r{j}{j}")
        fits = fits.withColumns({"__full": F.col("__full") & apart, f"__q{j}": F.transform(own, lambda u: F.try_divide(u, size))})
        fits = fits.withColumn(f"__c{j}", dot(F.col(f"__q{j}"), F.col("__rest")))
        fits = fits.withColumn("__rest", less(F.col("__rest"), F.col(f"__c{j}"), F.col(f"__q{j}")))
    for j in reversed(range(len(xs))):
        left = F.col(f"__c{j}")
        for i in range(j + 1, len(xs)):
            left = left - F.col(f"__r{j}{i}") * F.col(f"b_{xs[i]}")
        fits = fits.withColumn(f"b_{xs[j]}", F.when(F.col("__full"), F.try_divide(left, F.col(f"__r{j}{j}"))))
    unexplained = F.try_divide(dot(F.col("__rest"), F.col("__rest")), dot(F.col(y), F.col(y)))
    return df.select(*keys).distinct().join(fits, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *(f"b_{x}" for x in xs),
        F.when(F.col("__full"), 1.0 - unexplained).alias("r2"))


def retail_sales_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook and area, total sales regressed on drinks, groceries and
    dairy sales without intercept."""
    panel = read_retail_panel(spark, base_dir)
    obs = ["doc_id", "province_id", "region_id", "period"]
    xs = ["drinks", "groceries", "dairy"]
    wide = panel.where(F.col("measure").isin("total", *xs)) \
        .groupBy(*obs).pivot("measure", ["total", *xs]).agg(F.first("value"))
    return ols_no_intercept(wide, ["doc_id", "province_id", "region_id"], "period", "total", xs)


def retail_sales_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each province's sales standardised against all provinces of the same
    workbook, month and measure."""
    panel = read_retail_panel(spark, base_dir).where(
        (F.col("province_id") != 1) & F.col("value").isNotNull())
    z = zscore_by_group(panel, ["doc_id", "period", "measure"], "value")
    return z.select(*PANEL_COLUMNS, "zscore")


def retail_log_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural log of each retail series' calendar month-on-month ratio."""
    panel = read_retail_panel(spark, base_dir)
    keys = ["doc_id", "province_id", "region_id", "measure"]
    ch = period_changes(panel, keys, "period", "value", bases=("mom",), scale=1.0,
                        suffix="_rel", keep_bases=True)
    ratio = F.when(F.col("base_mom") != 0, F.col("value") / F.col("base_mom"))
    return ch.withColumn("ratio", ratio).select(
        "doc_id", "province_id", "region_id", "period", "measure", "ratio",
        F.when(F.col("ratio") > 0, F.log(F.col("ratio"))).alias("log_rate"))


# ---------------------------------------------------------------- release policies

def largest_workbook(panel: DataFrame) -> Column:
    """The first workbook, by name, with the most distinct months."""
    months = panel.groupBy("doc_id").agg(F.count_distinct("period").alias("months"))
    return months.agg(F.min(F.struct(-F.col("months"), "doc_id")).alias("w")).select("w.doc_id").scalar()


def retail_reload_if_grown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every workbook in order to an initially empty retail table,
    replacing it only when a batch has more distinct months; the final table
    is written (truncate and refill) with a change report."""
    panel = read_retail_panel(spark, base_dir)
    months = panel.groupBy("doc_id").agg(F.count_distinct("period").alias("months"))
    w = Window.partitionBy(F.lit(0)).orderBy("doc_id")
    best_before = F.coalesce(F.max("months").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0))
    decided = months.withColumn("replaced", F.col("months") > best_before)
    summary = decided.where("replaced").agg(
        F.count(F.lit(1)).cast("int").alias("replacements"), F.max("doc_id").alias("doc_id"))
    final = panel.join(summary, "doc_id").select(
        "doc_id", "province_id", "region_id", "period", "measure", "value", "replacements")
    write_table(summary.select("doc_id", "replacements",
                               (F.col("replacements") > 0).alias("changed")), spark,
                "retail_lake_reload_report")
    return write_table(final, spark, "retail_lake_table")


def retail_release_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each retail workbook's content differs from the previous
    workbook's over the months both cover (multiset comparison, null read as 0)."""
    checkpoint_dir(spark)
    # The panel feeds both sides of every comparison: checkpoint it once.
    panel = read_retail_panel(spark, base_dir).checkpoint()
    docs = workbook_cells(spark, base_dir, RETAIL_PREFIX).select("doc_id").distinct()
    order = Window.partitionBy(F.lit(0)).orderBy("doc_id")
    pairs = docs.withColumn("previous_doc_id", F.lag("doc_id").over(order)) \
        .where(F.col("previous_doc_id").isNotNull())
    here = panel.join(pairs, "doc_id")
    prev = (panel.select(F.col("doc_id").alias("previous_doc_id"), "province_id", "region_id",
                         "period", "measure", "value")
            .join(pairs.select(F.col("doc_id").alias("pair_doc"), "previous_doc_id"),
                  "previous_doc_id")
            .select(F.col("pair_doc").alias("doc_id"), "province_id", "region_id", "period",
                    "measure", "value"))
    common = here.select("doc_id", "period").distinct() \
        .join(prev.select("doc_id", "period").distinct(), ["doc_id", "period"])
    cmp = ["province_id", "region_id", "period", "measure", "v"]
    a = here.join(common, ["doc_id", "period"], "left_semi") \
        .withColumn("v", F.coalesce("value", F.lit(0.0))).select("doc_id", *cmp)
    b = prev.join(common, ["doc_id", "period"], "left_semi") \
        .withColumn("v", F.coalesce("value", F.lit(0.0))).select("doc_id", *cmp)
    counts = multiset_difference_counts(a, b, ["doc_id"], cmp[:-1] + ["v"])
    out = pairs.join(counts, "doc_id", "left")
    only_here = F.coalesce(F.col("only_left"), F.lit(0)).cast("bigint")
    only_prev = F.coalesce(F.col("only_right"), F.lit(0)).cast("bigint")
    return out.select("doc_id", "previous_doc_id", only_here.alias("only_here"),
                      only_prev.alias("only_previous"),
                      ((only_here > 0) | (only_prev > 0)).alias("differs"))


# ---------------------------------------------------------------- product prices

def price_blocks(cells: DataFrame) -> DataFrame:
    """Product prices of every price workbook: the rows under each regional
    anchor (up to a missing row or the next anchor) times the month columns
    the anchor row defines (column c is 2017-06 plus c-2 months)."""
    regions = F.create_map(*[F.lit(x) for anchor in PRICE_ANCHORS.items() for x in anchor])
    texts = F.col("cells")
    rows = grid.row_maps(cells).withColumn("label", trim_all(texts[F.lit(0)]))
    rows = rows.withColumn("region_id", F.when(F.col("label").isNotNull(), regions[F.col("label")]))
    segments = grid.segment_rows(rows, F.col("region_id").isNotNull())
    # A segment with an anchor begins with it.
    anchor = Window.partitionBy(*grid.SHEET, "segment").orderBy("row")
    products = segments.where("starts_with_anchor").withColumns({
        "region_id": F.first("region_id").over(anchor),
        "months": F.first(F.filter(F.map_keys(texts), lambda c: c >= 2)).over(anchor)}).where("row <> segment_start")
    t = F.trim(texts[F.col("month")])
    price = F.when(t == "///", F.lit(None).cast("double")).otherwise(parse_number_es(t))
    return products.withColumn("month", F.explode("months")).select(
        "doc_id", "region_id", "row", F.col("label").alias("product"), texts[F.lit(1)].alias("unit"),
        F.add_months(F.lit(PRICES_START).cast("date"), F.col("month") - 2).alias("period"), price.alias("price"))


def product_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price of each product by region and month from the price
    workbooks' anchored blocks, written as a table."""
    out = price_blocks(workbook_cells(spark, base_dir, PRICES_PREFIX, 0))
    return write_table(out, spark, "product_prices")


def product_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly, yearly and year-to-date change of every product price, with
    missing prices carried forward from the last known month."""
    prices = price_blocks(workbook_cells(spark, base_dir, PRICES_PREFIX, 0))
    series = ["doc_id", "region_id", "row"]
    known = carry_forward(prices, series, "period", "price", "known_price")
    return period_changes(known, series, "period", "known_price").select(
        *series, "product", "period", "known_price", "carried", "mom_pct", "yoy_pct", "ytd_pct")


def excel_serial_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spreadsheet serial day numbers in the header cells of the price
    workbooks' anchor rows, read as dates."""
    cells = workbook_cells(spark, base_dir, PRICES_PREFIX)
    anchor_rows = cells.where((F.col("col") == 0) & trim_all("text").startswith("Región ")) \
        .select(*grid.SHEET, "row").distinct()
    hdr = cells.where(F.col("col") >= 2).join(anchor_rows, [*grid.SHEET, "row"], "left_semi")
    return hdr.select("doc_id", "row", "col", "text", excel_serial_date("text").alias("day"))


def stack_retail_and_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail panel and product price panel stacked by column name."""
    panel = read_retail_panel(spark, base_dir)
    prices = price_blocks(workbook_cells(spark, base_dir, PRICES_PREFIX, 0))
    out = stack_tables([panel, prices])
    return out.select("doc_id", "province_id", "region_id", "period", "measure", "value", "row",
                      "product", "unit", "price")


def jobs_sales_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provincial retail sales per registered job (sales are in thousands)."""
    jobs = province_monthly(read_jobs_lake(spark, base_dir)).select("province_id", "period", "jobs")
    sales = read_retail_panel(spark, base_dir).where(F.col("measure") == "total") \
        .select("doc_id", "province_id", "region_id", "period", F.col("value").alias("sales"))
    j = sales.join(jobs, ["province_id", "period"])
    spj = F.when(F.col("jobs") != 0, F.col("sales") * 1000.0 / F.col("jobs"))
    return j.select("doc_id", "province_id", "region_id", "period", "jobs", "sales",
                    spj.alias("sales_per_job"))


# ---------------------------------------------------------------- generic cell jobs

def sheet_cell_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail sheets cut to their data area: skip 2 rows, columns 0 to 12,
    drop 2 footer rows."""
    return grid.grid_slice(workbook_cells(spark, base_dir, RETAIL_PREFIX), skip=2, first_col=0,
                           last_col=12, footer=2)


def anchor_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 34-row block under each regional anchor label of the price workbooks."""
    anchors = spark.createDataFrame(list(PRICE_ANCHORS.items()), "label string, region_id int")
    return grid.anchor_blocks(workbook_cells(spark, base_dir, PRICES_PREFIX), anchors, 1, 34)


def stride_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet split into a first block of 49 rows and blocks of 48."""
    return grid.stride_blocks(read_table(spark, base_dir, "sheet_cells"), 49, 48)


def cut_at_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail sheets cut at their first blank row below the header."""
    return grid.cut_at_blank(workbook_cells(spark, base_dir, RETAIL_PREFIX), 2)


def promote_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail body cells labelled with their column header (row 1)."""
    return grid.promote_header(workbook_cells(spark, base_dir, RETAIL_PREFIX), 1)


def transpose_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price workbook grids with months running down the rows."""
    return grid.transpose_grid(workbook_cells(spark, base_dir, PRICES_PREFIX))


def drop_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet without its empty columns and rows."""
    return grid.drop_empty(read_table(spark, base_dir, "sheet_cells"))


def cell_numbers_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workbook cell read as a Spanish-style number, or null."""
    cells = read_table(spark, base_dir, "sheet_cells")
    return cells.select("doc_id", "sheet", "row", "col", parse_number_es("text").alias("number"))


def real_retail_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly, yearly and year-to-date change (percent) of every retail series
    at constant prices (national rows excluded), per workbook, area and
    measure; null when a base month is absent, null or 0."""
    panel = read_retail_panel(spark, base_dir)
    cpi = cpi_panel(read_table(spark, base_dir, "cpi_values"),
                    read_table(spark, base_dir, "cpi_hierarchy"))
    real = real_sales(panel, cpi)
    keys = ["doc_id", "province_id", "region_id", "measure"]
    ch = period_changes(real, keys, "period", "real_value")
    return ch.select("doc_id", "province_id", "region_id", "period", "measure", "real_value",
                     "mom_pct", "yoy_pct", "ytd_pct")
