"""Registered jobs and wages by department and sector: lake load, named view,
provincial and regional marts, bulletins, constraints, incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.formatting import format_amount_es, month_label_es
from statpanel.functions.text import name_key
from statpanel.operators.cleaning import ordered_rows
from statpanel.operators.joins import encode_labels, month_spine, restrict_to_span
from statpanel.operators.loads import append_tail, replace_partitions, side_rows
from statpanel.operators.series import latest_n, month_index, period_changes, zscore_by_group
from statpanel.plans.lake import (general_level, jobs_lake, jobs_sides, national_wage,
                                  read_cpi_panel, read_jobs_lake, unknown_department_lines)
from statpanel.session import checkpoint_dir
from statpanel.sinks import append_rows, new_version, write_by_year, write_table
from statpanel.sources.tables import read_table

# Last extract file known at the end of 2023; later files form the incremental batch.
TARGET_LAST_FILE = "puestos_depto_sector_202312.csv"
# Provinces of the north-eastern region reported in the regional bulletin.
NEA_MEMBERS = [18, 22, 34, 54]
LAKE_OUT = ["period", "department_id", "province_id", "sector_code", "jobs", "mean_wage"]


def _target_filter():
    return F.col("source_file") <= F.lit(TARGET_LAST_FILE)


# ---------------------------------------------------------------- lake load

def dept_jobs_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the monthly department-by-sector extracts into the jobs lake table.

    Re-sent lines resolve to the latest file, suppression codes become 0,
    lines of departments missing from the dictionary are kept and written
    to a report table.  The table is written partitioned by year.
    """
    raw = read_table(spark, base_dir, "dept_jobs")
    departments = read_table(spark, base_dir, "departments")
    write_table(unknown_department_lines(raw, departments), spark, "dept_jobs_unknown_departments")
    return write_by_year(jobs_lake(raw), new_version(spark, "dept_jobs_lake"), "period")


def named_view(lake: DataFrame, departments: DataFrame, geo: DataFrame) -> DataFrame:
    names = F.broadcast(geo.select("province_id", "province_name").distinct())
    return (lake.join(departments.select("department_id", "department_name"), "department_id")
            .join(names, "province_id")
            .select("period", "department_id", "department_name", "province_id",
                    "province_name", "sector_code", "jobs", "mean_wage"))


def dept_jobs_named_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs and wages with department and province names, published as the
    temporary view ``dept_jobs_named``."""
    out = named_view(read_jobs_lake(spark, base_dir), read_table(spark, base_dir, "departments"),
                     read_table(spark, base_dir, "geo"))
    out.createOrReplaceTempView("dept_jobs_named")
    return out


# ---------------------------------------------------------------- provincial marts

def province_monthly(lake: DataFrame) -> DataFrame:
    return lake.groupBy("province_id", "period").agg(
        F.sum("jobs").alias("jobs"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("department_id").alias("departments"))


def province_jobs_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered jobs per province and month, summed over departments and sectors."""
    return province_monthly(read_jobs_lake(spark, base_dir)).select(
        "province_id", "period", "jobs", F.col("lines").cast("bigint"),
        F.col("departments").cast("bigint"))


def province_and_country(lake: DataFrame) -> DataFrame:
    prov = province_monthly(lake).select("province_id", "period", "jobs")
    country = prov.groupBy("period").agg(F.sum("jobs").alias("jobs")) \
        .select(F.lit(1).cast("int").alias("province_id"), "period", "jobs")
    return prov.unionByName(country)


def province_jobs_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly, yearly and year-to-date change of jobs per province and for the
    country (province 1), in percent and in levels."""
    series = province_and_country(read_jobs_lake(spark, base_dir))
    ch = period_changes(series, ["province_id"], "period", "jobs", diffs=True)
    return ch.select("province_id", "period", "jobs", "mom_pct", "yoy_pct", "ytd_pct",
                     *[F.col(b + "_diff").cast("bigint").alias(b + "_diff")
                       for b in ("mom", "yoy", "ytd")])


def peaks(series: DataFrame, keys: list[str], value: str = "jobs") -> DataFrame:
    """Historic maximum per key with its month (earliest on a tie) and the
    latest non-null value."""
    ok = series.where(F.col(value).isNotNull())
    agg = ok.groupBy(*keys).agg(
        F.max(F.struct(F.col(value), (-month_index("period")).alias("neg_m"),
                       F.col("period"))).alias("pk"),
        F.max(F.struct("period", value)).alias("lt"))
    return agg.select(*keys, F.col("pk." + value).alias("peak_" + value),
                      F.col("pk.period").alias("peak_period"),
                      F.col("lt.period").alias("latest_period"),
                      F.col("lt." + value).alias("latest_" + value))


def province_jobs_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historic peak of jobs per province, its month and the latest month's gap to it."""
    monthly = province_monthly(read_jobs_lake(spark, base_dir))
    p = peaks(monthly, ["province_id"])
    gap = F.when(F.col("peak_jobs") != 0,
                 (F.col("latest_jobs") / F.col("peak_jobs") - 1.0) * 100.0)
    return p.select("province_id", "peak_jobs", "peak_period", "latest_period", "latest_jobs",
                    gap.alias("gap_pct"))


def sector_job_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each sector in its province's jobs, per month."""
    lake = read_jobs_lake(spark, base_dir)
    agg = lake.groupBy("province_id", "period", "sector_code").agg(F.sum("jobs").alias("jobs"))
    total = F.sum("jobs").over(Window.partitionBy("province_id", "period"))
    share = F.when(F.col("__t") != 0, F.col("jobs") * 100.0 / F.col("__t"))
    return agg.withColumn("__t", total).select("province_id", "period", "sector_code", "jobs",
                                               share.alias("share_pct"))


def province_jobs_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs per province labelled at month end, with empty months inside each
    province's span shown as zero."""
    monthly = province_monthly(read_jobs_lake(spark, base_dir)).select("province_id", "period",
                                                                       "jobs")
    bounds = monthly.groupBy("province_id").agg(F.min("period").alias("s"),
                                                F.max("period").alias("e"))
    spine = month_spine(bounds, "s", "e").select("province_id", "period")
    filled = spine.join(monthly, ["province_id", "period"], "left")
    return filled.select("province_id", F.last_day("period").alias("month_end"),
                         F.coalesce(F.col("jobs"), F.lit(0).cast("bigint")).alias("jobs"))


def latest_province_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest thirteen monthly job totals of each province."""
    monthly = province_monthly(read_jobs_lake(spark, base_dir))
    return latest_n(monthly, ["province_id"], "period", 13).select(
        "province_id", F.col("recency").cast("int"), "period", "jobs")


def top_departments(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The departments with the most jobs in the latest month, ranked."""
    lake = read_jobs_lake(spark, base_dir)
    latest = lake.agg(F.max("period")).scalar()
    month = lake.where(F.col("period") == latest)
    per_dept = month.groupBy("department_id").agg(F.sum("jobs").alias("jobs"),
                                                  F.max("period").alias("period"))
    top = ordered_rows(per_dept, [F.col("jobs").desc_nulls_last(), F.col("department_id")], n)
    return top.select("ordinal", "department_id", "period", "jobs")


# ---------------------------------------------------------------- regional marts

def regional_series(monthly: DataFrame, members: list[int]) -> DataFrame:
    """Members' monthly jobs and their total (null unless all members report),
    long by ``unit``, at every period where any member has a row."""
    m = monthly.where(F.col("province_id").isin(members))
    wide = m.groupBy("period").pivot("province_id", members).agg(F.first("jobs"))
    cols = [F.col(str(p)) for p in members]
    all_present = F.lit(True)
    for c in cols:
        all_present = all_present & c.isNotNull()
    total = F.when(all_present, sum(cols[1:], cols[0]))
    wide = wide.withColumn("total", total)
    stack = F.explode(F.array(*[F.struct(F.lit(str(p)).alias("unit"),
                                         F.col(str(p)).cast("bigint").alias("jobs"))
                                for p in members],
                              F.struct(F.lit("total").alias("unit"),
                                       F.col("total").cast("bigint").alias("jobs"))))
    return wide.select("period", stack.alias("u")).select("u.unit", "period", "u.jobs")


def regional_mart(lake: DataFrame, members: list[int]) -> DataFrame:
    series = regional_series(province_monthly(lake), members)
    ch = period_changes(series, ["unit"], "period", "jobs")
    return ch.select("unit", "period", "jobs", "mom_pct", "yoy_pct", "ytd_pct")


def employment_regional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs of the four north-eastern provinces and their total with changes;
    written as the regional mart table."""
    return write_table(regional_mart(read_jobs_lake(spark, base_dir), NEA_MEMBERS), spark, "employment_regional")


def employment_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional bulletin figures for the latest month: levels, differences,
    member shares and historic peaks."""
    series = regional_series(province_monthly(read_jobs_lake(spark, base_dir)), NEA_MEMBERS)
    ch = period_changes(series, ["unit"], "period", "jobs", diffs=True)
    month = series.where((F.col("unit") == "total") & F.col("jobs").isNotNull()) \
        .agg(F.max("period")).scalar()
    at = ch.where(F.col("period") == month)
    total = F.max(F.when(F.col("unit") == "total", F.col("jobs"))).over(Window.partitionBy("period"))
    at = at.withColumn("share_pct", F.when(total != 0, F.col("jobs") * 100.0 / total))
    pk = peaks(series, ["unit"]).select("unit", "peak_jobs", "peak_period")
    return at.join(pk, "unit", "left").select(
        "unit", "period", "jobs", *[F.col(b + "_diff").cast("bigint").alias(b + "_diff")
                                    for b in ("mom", "yoy", "ytd")],
        "share_pct", "peak_jobs", "peak_period")


# ---------------------------------------------------------------- constraints

def dept_jobs_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key, foreign-key, not-null and consistency violations of the raw
    extracts, counted per rule and department."""
    raw = read_table(spark, base_dir, "dept_jobs")
    dims = read_table(spark, base_dir, "departments").select(
        "department_id", F.col("province_id").alias("dim_province"))
    line = ["source_file", "period", "department_id", "sector_code", "jobs", "mean_wage"]
    dup = (raw.groupBy(*line).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1)
           .groupBy("department_id").agg(F.sum(F.col("n") - 1).alias("violations"))
           .select(F.lit("duplicate_line").alias("rule"), "department_id", "violations"))
    known = dims.withColumn("__known", F.lit(True))
    counted = raw.groupBy("department_id", "province_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("jobs").isNull()).alias("null_jobs"))
    per = counted.join(known, "department_id", "left").groupBy("department_id").agg(
        F.sum(F.when(F.col("__known").isNull(), F.col("lines"))).alias("unknown_department"),
        F.sum("null_jobs").alias("null_jobs"),
        F.sum(F.when(F.col("__known") & (F.col("province_id") != F.col("dim_province")), F.col("lines")))
        .alias("province_mismatch"))
    rules = ["unknown_department", "null_jobs", "province_mismatch"]
    long = per.select("department_id", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules])).alias("x"))
    long = long.select("x.rule", "department_id", "x.violations")
    return dup.unionByName(long).where(F.col("violations") > 0).select(
        "rule", "department_id", F.col("violations").cast("bigint"))


# ---------------------------------------------------------------- wages

def province_wages(lake: DataFrame) -> DataFrame:
    ok = lake.where((F.col("jobs") > 0) & F.col("mean_wage").isNotNull())
    return ok.groupBy("province_id", "period").agg(
        (F.sum(F.col("jobs") * F.col("mean_wage")) / F.sum("jobs")).alias("nominal_wage"))


def real_wages(lake: DataFrame, panel: DataFrame) -> DataFrame:
    cpi = general_level(panel, [1]).select("period", F.col("value").alias("cpi"))
    j = province_wages(lake).join(cpi, "period", "left")
    real = F.when(F.col("cpi") != 0, F.col("nominal_wage") / (F.col("cpi") / 100.0))
    return j.select("province_id", "period", "nominal_wage", "cpi", real.alias("real_wage"))


def real_wage_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs-weighted mean wage per province and month, and the same wage at
    constant prices of the national general level."""
    return real_wages(read_jobs_lake(spark, base_dir), read_cpi_panel(spark, base_dir))


def format_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provincial mean wages (nominal and real) printed as local currency text."""
    w = real_wages(read_jobs_lake(spark, base_dir), read_cpi_panel(spark, base_dir))
    return w.select("province_id", "period", format_amount_es("nominal_wage").alias("amount_text"),
                    format_amount_es("real_wage").alias("real_text"))


def wage_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest national mean wage with its three changes and printed month."""
    series = national_wage(read_jobs_lake(spark, base_dir)).withColumn("__k", F.lit(0))
    ch = period_changes(series, ["__k"], "period", "wage")
    latest = series.agg(F.max("period")).scalar()
    return ch.where(F.col("period") == latest).select(
        "period", month_label_es("period", "long").alias("month_label"), "wage", "mom_pct",
        "yoy_pct", "ytd_pct")


def department_wage_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each department's mean wage standardised against the other departments
    of its province in the same month."""
    lake = read_jobs_lake(spark, base_dir)
    ok = lake.where((F.col("jobs") > 0) & F.col("mean_wage").isNotNull())
    per = ok.groupBy("department_id", "period").agg(
        (F.sum(F.col("jobs") * F.col("mean_wage")) / F.sum("jobs")).alias("wage"),
        F.min("province_id").alias("province_id"))
    z = zscore_by_group(per, ["province_id", "period"], "wage")
    return z.select("department_id", "period", "province_id", "wage", "zscore")


def append_if_moved(spark: SparkSession, base_dir: str, tolerance: float = 1.99) -> DataFrame:
    """Append the latest published national wage, taken without its date, as
    the month after the stored series when it moved by at least the tolerance.

    The stored series is every month before the latest; the output is the
    appended row, or nothing.
    """
    checkpoint_dir(spark)
    # One row per month: checkpointed so the lake is not rebuilt for every use.
    series = national_wage(read_jobs_lake(spark, base_dir)).checkpoint()
    latest = series.agg(F.max("period")).scalar()
    target = series.where(F.col("period") <= F.add_months(latest, -1))
    observed = series.where(F.col("period") == latest).select(F.col("wage").alias("observed"))
    last = target.agg(F.max(F.struct("period", "wage")).alias("l")) \
        .select(F.col("l.period").alias("last_period"), F.col("l.wage").alias("last_wage"))
    moved = last.withColumn("observed", observed.agg(F.max("observed")).scalar())
    out = moved.where(F.abs(F.col("observed") - F.col("last_wage")) >= tolerance).select(
        F.add_months("last_period", 1).alias("period"), F.col("observed").alias("wage"))
    table = new_version(spark, "wage_series")
    append_rows(table, target.select("period", "wage"))
    append_rows(table, out)
    return out



# ---------------------------------------------------------------- names and codes

def department_names_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department and province names as comparison keys."""
    d = read_table(spark, base_dir, "departments")
    return d.select("department_id", name_key("department_name").alias("name_key"),
                    name_key("province_name").alias("province_key"))


def province_label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province codes of the free-text province names in the department
    dictionary; unmatched labels keep a null code."""
    labels = read_table(spark, base_dir, "departments").select(
        F.col("province_name").alias("label")).distinct()
    geo = F.broadcast(read_table(spark, base_dir, "geo"))
    return encode_labels(labels, "label", geo, "province_name", "province_id").select(
        "label", F.col("province_id").cast("int"))


# ---------------------------------------------------------------- calendar parts

def period_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of every month in the jobs data."""
    p = read_table(spark, base_dir, "dept_jobs").select("period").distinct()
    first = F.trunc("period", "month")
    return p.select("period", F.year("period").alias("year"), F.month("period").alias("month"),
                    F.add_months(first, 1).alias("next_month"),
                    F.add_months(first, -12).alias("year_earlier"),
                    F.make_date(F.year("period") - 1, F.lit(12), F.lit(1))
                    .alias("previous_december"))


# ---------------------------------------------------------------- incremental loads

def dept_jobs_append_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-based incremental load: per (department, sector) series append
    only the batch lines beyond the stored row count.

    The stored table (extracts up to the end of 2023) is written, the batch
    lake is staged once as a table, the tail is appended to the stored table,
    and the number of rows added is written as a report.
    """
    sides = write_table(jobs_sides(read_table(spark, base_dir, "dept_jobs"), _target_filter()), spark,
                        "dept_jobs_tail_stage")
    tail = write_table(append_tail(sides, ["department_id", "sector_code"], "period").select(*LAKE_OUT), spark,
                       "dept_jobs_tail")
    table = new_version(spark, "dept_jobs_tail_table")
    append_rows(table, side_rows(sides, "stored").select(*LAKE_OUT))
    append_rows(table, tail)
    write_table(tail.agg(F.count(F.lit(1)).alias("rows_added")), spark, "dept_jobs_tail_report")
    return tail


def dept_jobs_replace_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partition-level reload: a year's rows come from the batch when its row
    count differs from the stored table's.  The stored table is written by
    year, the batch staged once, and only the replaced years are overwritten."""
    cols = ["period", "department_id", "sector_code", "jobs", "mean_wage"]
    sides = write_table(jobs_sides(read_table(spark, base_dir, "dept_jobs"), _target_filter()), spark,
                        "dept_jobs_year_stage")
    decided = write_table(replace_partitions(sides, F.year("period")).select(*cols, "from_batch"), spark,
                          "dept_jobs_year_decision")
    table = new_version(spark, "dept_jobs_by_year")
    write_by_year(side_rows(sides, "stored").select(*cols), table, "period")
    write_by_year(decided.where("from_batch").select(*cols), table, "period")
    return decided


def restrict_jobs_to_cpi_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs lake rows within the span of months covered by the price data."""
    lake = read_jobs_lake(spark, base_dir).select(*LAKE_OUT)
    return restrict_to_span(lake, "period", read_table(spark, base_dir, "cpi_values"), "period")


COUNTRY = 1


def growth_contributions(lake: DataFrame) -> DataFrame:
    """Points that each sector adds to the yearly growth of its province's jobs,
    and of the country's (province 1).

    A month's jobs are also counted as the base of the month a year later, so
    sectors that appear or vanish keep a row, and no table is joined to itself.
    """
    jobs = F.coalesce("jobs", F.lit(0))
    cells = lake.groupBy("province_id", "period", "sector_code").agg(F.sum(jobs).alias("jobs"))
    moments = F.array(F.struct(F.col("period"), F.col("jobs"), F.lit(None).cast("bigint").alias("previous")),
                      F.struct(F.add_months("period", 12).alias("period"), F.lit(None).cast("bigint").alias("jobs"),
                               F.col("jobs").alias("previous")))
    pairs = cells.withColumn("province_id", F.explode(F.array("province_id", F.lit(COUNTRY)))) \
        .select("province_id", "sector_code", F.explode(moments).alias("m"))
    sums = pairs.groupBy("province_id", "m.period", "sector_code").agg(F.sum("m.jobs").alias("jobs"), F.sum("m.previous").alias("previous"))
    whole = Window.partitionBy("province_id", "period")
    sums = sums.withColumns({"__now": F.count("jobs").over(whole), "__base": F.sum("previous").over(whole)})
    now, before = F.coalesce("jobs", F.lit(0)), F.coalesce("previous", F.lit(0))
    return sums.where((F.col("__now") > 0) & F.col("__base").isNotNull()).select(
        "province_id", "period", "sector_code", now.alias("jobs"), before.alias("previous_jobs"),
        F.try_divide((now - before) * 100.0, F.col("__base").cast("double")).alias("contribution_pp"))


def jobs_growth_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contribution of every activity sector to the yearly growth of registered jobs."""
    return growth_contributions(read_jobs_lake(spark, base_dir))
