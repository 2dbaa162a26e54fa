"""Panels recovered from the decoded workbooks of statistics offices:
registered employment, activity, industrial production, airport passengers,
census figures, construction and basic baskets.

A workbook's kind is the prefix of its ``doc_id``; workbooks of one kind are
releases of one publication and are all read.  Sheets are either wide, with a
header over every value column, or have a few fixed columns; each function
names the layout it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.formatting import cut_decimals
from statpanel.functions.parsing import excel_serial_date, parse_month_es, parse_number_es
from statpanel.functions.text import name_key, trim_all
from statpanel.operators import grid
from statpanel.operators.cleaning import patch_values
from statpanel.operators.joins import encode_labels
from statpanel.operators.loads import latest_per_key
from statpanel.operators.series import month_index, per_capita, period_changes
from statpanel.sinks import write_table
from statpanel.sources.tables import read_table

COUNTRY = 1
CHANGES = ["mom_pct", "yoy_pct", "ytd_pct"]


def report_cells(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """The cells of all workbooks of one kind."""
    return read_table(spark, base_dir, "report_cells").where(F.col("doc_id").startswith(kind + "-"))


def number(text: Column | str) -> Column:
    """A published figure, with or without a percent sign; '...', '///', '-'
    and other marks are null."""
    return parse_number_es(F.regexp_replace(trim_all(text), r"\s*%$", ""))


def fixed_columns(cells: DataFrame, **columns: int) -> DataFrame:
    """One row per sheet row with the trimmed texts of the named columns."""
    texts = [F.max(F.when(F.col("col") == at, trim_all("text"))).alias(name) for name, at in columns.items()]
    return cells.where(F.col("col").isin(*columns.values())).groupBy(*grid.SHEET, "row").agg(*texts)


def month_after(start: str, months: Column) -> Column:
    return F.add_months(F.lit(start).cast("date"), months)


# ---------------------------------------------------------------- employment

# Sheets with a column per province, and with a column per worker category.
PROVINCE_SHEETS, CATEGORY_SHEETS = (13, 14), (3, 4)
ORIGINAL_SHEETS = (13, 3)
# Record types: 1 for provinces, then the worker categories in column order.
WORKERS = {2: "private", 3: "public", 4: "household", 5: "self_employed", 6: "simplified", 7: "social", 8: "total"}


def employment_records(cells: DataFrame, geo: DataFrame) -> DataFrame:
    """Registered jobs in thousands, original and seasonally adjusted.

    Row 1 heads the columns and months run down from row 2.  ``record_type`` 1
    has one series per province since 2009 (province 1 is the country), types 2
    to 8 have the country's worker categories and their total since 2012.  A
    month that only one of the two sheets has leaves the other value null.
    """
    named = grid.promote_header(cells.where(F.col("sheet").isin(*PROVINCE_SHEETS, *CATEGORY_SHEETS)), 1) \
        .where(F.col("col") >= 1)
    by_province = F.col("sheet").isin(*PROVINCE_SHEETS)
    coded = encode_labels(named, "header", F.broadcast(geo), "province_name", "province_id")
    country = ~by_province | (name_key("header") == "total")
    months = F.col("row") - 2
    jobs, original = number("text"), F.col("sheet").isin(*ORIGINAL_SHEETS)
    return coded.groupBy(
        "doc_id", F.when(by_province, 1).otherwise(F.col("col") + 1).alias("record_type"),
        F.when(country, COUNTRY).otherwise(F.col("province_id")).alias("province_id"),
        F.when(by_province, month_after("2009-01-01", months)).otherwise(month_after("2012-01-01", months)).alias("period"),
    ).agg(F.max(F.when(original, jobs)).alias("jobs"), F.max(F.when(~original, jobs)).alias("adjusted_jobs"))


def employment_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered employment by province and record type, written as a table."""
    panel = employment_records(report_cells(spark, base_dir, "empleo"), read_table(spark, base_dir, "geo"))
    return write_table(panel, spark, "employment_panel")


def national_employment(records: DataFrame) -> DataFrame:
    """Each worker category as a percent of the total, cut to one decimal, and
    the changes of total and private jobs (original series, percent)."""
    wide = records.where(F.col("record_type") > 1).groupBy("doc_id", "period") \
        .pivot("record_type", list(WORKERS)).agg(F.max("jobs")).withColumnsRenamed({str(k): v for k, v in WORKERS.items()})
    for name in ("total", "private"):
        wide = period_changes(wide, ["doc_id"], "period", name).withColumnsRenamed({c: f"{name}_{c}" for c in CHANGES})
    shares = {f"{w}_share_pct": cut_decimals(F.when(F.col("total") != 0, F.col(w) * 100.0 / F.col("total")), 1, "trunc")
              for w in WORKERS.values() if w != "total"}
    return wide.withColumns(shares)


def employment_national(spark: SparkSession, base_dir: str) -> DataFrame:
    """National employment mart: category shares and changes of total and private jobs."""
    cells = report_cells(spark, base_dir, "empleo").where(F.col("sheet").isin(*CATEGORY_SHEETS))
    return write_table(national_employment(employment_records(cells, read_table(spark, base_dir, "geo"))), spark,
                       "employment_national")


def jobs_per_thousand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered jobs per thousand inhabitants of each province, every January.

    Jobs come from every employment workbook, inhabitants from the latest
    census workbook that has the province and year.
    """
    cells = report_cells(spark, base_dir, "empleo").where(F.col("sheet").isin(*PROVINCE_SHEETS))
    jobs = employment_records(cells, read_table(spark, base_dir, "geo")) \
        .where((F.col("province_id") != COUNTRY) & F.col("jobs").isNotNull()) \
        .select("doc_id", "province_id", "period", "jobs")
    people = census_population(report_cells(spark, base_dir, "censo")) \
        .where(F.col("area_id") == F.col("province_id")).groupBy("province_id", "year") \
        .agg(F.max_by("value", "doc_id").alias("population"))
    return per_capita(jobs, people, ["province_id"], "jobs").drop("year")


# ---------------------------------------------------------------- activity and industry

def sector_activity(cells: DataFrame) -> DataFrame:
    """Activity index of every sector (``sector_id`` is its column) and of the
    whole economy (``sector_id`` 0), with changes in percent.

    Months run down from row 5, from 2004-01 for sectors and 2004-02 for the
    general index, whose yearly and monthly changes are also published.  The
    ranks order a month's sectors by each change, largest first.
    """
    sectors = grid.promote_header(cells.where(F.col("sheet") == 0), 4).where((F.col("col") >= 2) & F.col("header").isNotNull()) \
        .select("doc_id", F.col("col").alias("sector_id"), trim_all("header").alias("sector"),
                month_after("2004-01-01", F.col("row") - 5).alias("period"), number("text").alias("value"))
    general = fixed_columns(cells.where((F.col("sheet") == 1) & (F.col("row") >= 5)), value=2, yoy=3, mom=5)
    general = general.select("doc_id", F.lit(0).alias("sector_id"), F.lit("general").alias("sector"),
                             month_after("2004-02-01", F.col("row") - 5).alias("period"), number("value").alias("value"),
                             number("yoy").alias("published_yoy_pct"), number("mom").alias("published_mom_pct"))
    panel = period_changes(sectors.unionByName(general, allowMissingColumns=True), ["doc_id", "sector_id"], "period", "value")
    ranked = Window.partitionBy("doc_id", "period", F.col("sector_id") == 0)
    return panel.withColumns({c.replace("pct", "rank"): F.when(
        (F.col("sector_id") != 0) & F.col(c).isNotNull(), F.row_number().over(ranked.orderBy(F.col(c).desc_nulls_last(), "sector")))
        for c in CHANGES})


def activity_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Economic activity by sector since 2004 with changes and their ranks."""
    return write_table(sector_activity(report_cells(spark, base_dir, "actividad")), spark, "activity_by_sector")


# Columns of the whole industry and its six main branches.
BRANCH_COLUMNS = [3, 4, 21, 30, 40, 53, 64]


def industry_series(cells: DataFrame) -> DataFrame:
    """Industrial production of the country and of the province, in percent.

    Sheets 2, 3 and 4 hold levels, yearly and cumulative changes; a row with
    only a year opens its months.  Sheet 5 holds the province's yearly changes,
    kept where the row has a status.
    """
    sheets = cells.where(F.col("sheet").isin(2, 3, 4))
    labels = fixed_columns(sheets.where(F.col("row") > 4), year=0, month=1)
    above = Window.partitionBy(*grid.SHEET).orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = F.last(F.when(F.col("year").rlike(r"^\d{4}$"), F.col("year")), ignorenulls=True).over(above)
    dated = labels.withColumn("period", parse_month_es(F.concat_ws(" ", "month", year))) \
        .where(F.col("period").isNotNull()).select(*grid.SHEET, "row", "period")
    values = grid.promote_header(sheets.where(F.col("col").isin(BRANCH_COLUMNS)), 4).join(dated, [*grid.SHEET, "row"])
    measure = {name: F.max(F.when(F.col("sheet") == s, number("text"))).alias(name)
               for s, name in ((2, "level"), (3, "published_yoy_pct"), (4, "published_ytd_pct"))}
    country = values.groupBy("doc_id", "col", "period").agg(
        F.max(F.when(F.col("sheet") == 2, trim_all("header"))).alias("series"), *measure.values())
    country = period_changes(country, ["doc_id", "col"], "period", "level", bases=("mom",)).drop("col")
    rows = cells.where(F.col("sheet") == 5)
    status = fixed_columns(rows.where(F.col("row") >= 2), month=0, status=7).where(F.coalesce("status", F.lit("")) != "")
    province = grid.promote_header(rows.where(F.col("col").between(1, 6)), 0).join(status, [*grid.SHEET, "row"]).select(
        "doc_id", trim_all("header").alias("series"), parse_month_es("month").alias("period"),
        number("text").alias("published_yoy_pct")).where(F.col("period").isNotNull())
    return country.withColumn("area", F.lit("country")).unionByName(
        province.withColumn("area", F.lit("province")), allowMissingColumns=True)


def industrial_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industrial production: levels, computed and published changes, and the
    province's yearly changes."""
    return write_table(industry_series(report_cells(spark, base_dir, "industria")), spark, "industrial_production")


# ---------------------------------------------------------------- airports and construction

# Published passengers that were wrong: airport, value as published, right value.
AIRPORT_CORRECTIONS = [("Esteros del Sol", 32200.0, 19646.0), ("Esteros del Sol", 39478.0, 18555.0),
                       ("Esteros del Sol", 40395.0, 19648.0)]


def passengers_by_airport(cells: DataFrame, corrections: list[tuple[str, float, float]] = AIRPORT_CORRECTIONS,
                          table: str = "TABLA 11") -> DataFrame:
    """(doc_id, row, airport, period, published, passengers, patched), in persons.

    Under the table's title cell stand a row of month dates and one row per
    airport with thousands of passengers, up to the total or a row without a
    name.  ``passengers`` has the hand-kept ``corrections``.
    """
    title = F.col("name") == table
    sheet = Window.partitionBy(*grid.SHEET)
    rows = grid.row_maps(cells).withColumn("name", trim_all(F.col("cells")[F.lit(1)]))
    rows = rows.withColumn("header", F.min(F.when(title, F.col("row"))).over(sheet) + 1)
    rows = rows.withColumn("dates", F.max(F.when(F.col("row") == F.col("header"), F.map_entries("cells"))).over(sheet)) \
        .where(F.col("row") > F.col("header"))
    so_far = sheet.orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = F.count(F.when(F.col("name") != "Total", 1)).over(so_far)
    airports = rows.withColumn("named", named).where(F.col("row") - F.col("header") == F.col("named"))
    value = F.round(number(F.col("cells")[F.col("month.key")]) * 1000)
    months = airports.withColumn("month", F.explode(F.filter("dates", lambda d: d["key"] >= 2))).select(
        "doc_id", "row", F.col("name").alias("airport"), excel_serial_date(F.col("month.value")).alias("period"), value.alias("published"))
    patches = cells.sparkSession.createDataFrame(corrections, "airport string, match double, new_value double") \
        .withColumn("mode", F.lit("old_value"))
    readable = months.where(F.col("period").isNotNull() & F.col("published").isNotNull()).withColumn("passengers", F.col("published"))
    return patch_values(readable, patches, ["airport"], "period", "passengers", modes=["old_value"])


def airport_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers per airport and month from every aviation workbook, after the hand-kept corrections."""
    found = passengers_by_airport(report_cells(spark, base_dir, "aviacion"))
    return write_table(found.select("doc_id", "airport", "period", "passengers"), spark, "airport_passengers")


def patched_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published passenger figure beside the figure that counts, to review the hand-kept corrections."""
    found = passengers_by_airport(report_cells(spark, base_dir, "aviacion"))
    return found.select("doc_id", "airport", "period", "published", "passengers", "patched")


def airport_yearly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers of every airport and year over all workbooks, the latest
    workbook's figure counting, with the change on the year before over the
    months that both years have, and the share of all airports."""
    found = passengers_by_airport(report_cells(spark, base_dir, "aviacion").where(F.col("sheet") == 0))
    monthly = latest_per_key(found, ["airport", "period"], ["doc_id", "row"], ["passengers"])
    earlier = F.max("passengers").over(Window.partitionBy("airport").orderBy("__month").rangeBetween(-12, -12))
    monthly = monthly.withColumn("__month", month_index("period")).withColumn("earlier", earlier)
    both = F.col("earlier").isNotNull()
    yearly = monthly.groupBy("airport", F.year("period").alias("year")).agg(
        F.sum("passengers").cast("bigint").alias("passengers"), F.count("*").cast("int").alias("months"),
        F.sum(F.when(both, F.col("passengers"))).alias("now"), F.sum("earlier").alias("before"))
    everywhere = yearly.groupBy("year").agg(F.sum("passengers").alias("everywhere"))
    return yearly.join(everywhere, "year").select(
        "airport", "year", "passengers", "months", (F.try_divide("now", "before") * 100 - 100).alias("yoy_pct"),
        (F.try_divide("passengers", "everywhere") * 100).alias("share_pct"))


def construction_series(cells: DataFrame, geo: DataFrame) -> DataFrame:
    """Active construction firms and registered jobs of a workbook's province and
    of the country (province 1), with the published changes in percent."""
    names = cells.where((F.col("sheet") == 0) & (F.col("row") == 4) & (F.col("col") == 1)).select("doc_id", "text")
    coded = encode_labels(names, "text", F.broadcast(geo), "province_name", "province_id") \
        .select("doc_id", F.col("province_id").alias("own_province"))
    rows = fixed_columns(cells, date=0, **{f"c{i}": i for i in range(1, 9)}) \
        .withColumn("period", excel_serial_date("date")).where(F.col("period").isNotNull())
    # The columns of (province, country) on the sheets of firms and of jobs.
    columns = {"firms": (0, 1, 2), "firms_yoy_pct": (0, 3, 4), "jobs": (1, 1, 2), "jobs_mom_pct": (1, 3, 6),
               "jobs_yoy_pct": (1, 4, 7), "jobs_ytd_pct": (1, 5, 8)}
    areas = [F.struct(F.lit(i == 1).alias("country"), *[
        F.when(F.col("sheet") == at[0], number(f"c{at[1 + i]}")).alias(name) for name, at in columns.items()]) for i in (0, 1)]
    long = rows.select("doc_id", "period", F.explode(F.array(*areas)).alias("a")).select("doc_id", "period", "a.*")
    wide = long.groupBy("doc_id", "country", "period").agg(*[F.max(c).alias(c) for c in columns])
    return wide.join(coded, "doc_id", "left").select(
        "doc_id", F.when(F.col("country"), COUNTRY).otherwise(F.col("own_province")).alias("province_id"), "period", *columns)


def construction_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Construction firms and jobs by province and country with published changes."""
    out = construction_series(report_cells(spark, base_dir, "construccion"), read_table(spark, base_dir, "geo"))
    return write_table(out, spark, "construction_activity")


# ---------------------------------------------------------------- census

def census_population(cells: DataFrame) -> DataFrame:
    """Inhabitants per area and year.  Columns 0, 2 and 3 identify the area; a
    province has its own code as area code, the country has neither."""
    population = cells.where(F.col("sheet") == 0)
    areas = fixed_columns(population.where(F.col("row") >= 1), province=0, country=1, area_id=2, area=3)
    values = grid.promote_header(population.where(F.col("col") >= 4), 0).withColumn("year", F.trim("header").try_cast("int"))
    return values.where(F.col("year").isNotNull()).join(areas, [*grid.SHEET, "row"]).select(
        "doc_id", F.coalesce(F.col("province").try_cast("int"), F.lit(COUNTRY)).alias("province_id"),
        F.coalesce(F.col("area_id").try_cast("int"), F.lit(COUNTRY)).alias("area_id"),
        F.coalesce("area", "country").alias("area"), "year", number("text").alias("value"))


def census_profile(cells: DataFrame) -> DataFrame:
    """The profile of every department, one row per figure; departments with a
    missing or unreadable figure are left out."""
    profile = cells.where(F.col("sheet") == 1)
    headers = profile.where((F.col("row") == 0) & (F.col("col") >= 2)).groupBy("doc_id").agg(F.count_distinct("col").alias("fields"))
    rows = profile.where(F.col("row") >= 1).groupBy("doc_id", "row").agg(
        F.max(F.when(F.col("col") == 0, F.trim("text").try_cast("int"))).alias("area_id"),
        F.max(F.when(F.col("col") == 1, trim_all("text"))).alias("area"),
        F.count_distinct(F.when((F.col("col") >= 2) & number("text").isNotNull(), F.col("col"))).alias("readable"))
    complete = rows.join(F.broadcast(headers), "doc_id").where(
        (F.col("readable") == F.col("fields")) & F.col("area_id").isNotNull() & F.col("area").isNotNull())
    return grid.promote_header(profile.where(F.col("col") >= 2), 0).join(complete, ["doc_id", "row"]).select(
        "doc_id", "area_id", "area", trim_all("header").alias("field"), number("text").alias("value"))


def census_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly population and the census profile as one table of figures; the
    field of a population figure is 'population' and it has a year."""
    cells = report_cells(spark, base_dir, "censo")
    population = census_population(cells).withColumn("field", F.lit("population"))
    out = population.unionByName(census_profile(cells), allowMissingColumns=True)
    return write_table(out, spark, "census_tables")
