"""Payroll: clean the rows of payroll workbooks and summarise salaries.

Cleaning normalises the headers (lower case, white-space runs to ``_``, ``employee_`` removed),
lower-cases every text value, parses the hire date from any of its three delivered forms and
derives the hire year. It is a single projection with no shuffle.

The summaries group by department or hire year. Exact medians are taken from salary counts
per department, so a department's work is bounded by its number of distinct salaries rather
than by its rows; approximate quartiles use Spark's mergeable percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.functions.dates import HIRE_DATE_FORMATS, parse_dates
from tidystage.functions.text import lower_strings, normalize_names
from tidystage.operators.reshape import derive_year
from tidystage.sources.tables import read_table

SALARY_COLUMNS = ["path", "row_no", "name", "home_department", "job_title", "initial_hire_date",
                  "annual_base_salary", "fte", "hire_year"]


def clean_payroll(payroll: DataFrame) -> DataFrame:
    """Normalised headers, lower-cased text, parsed hire date and hire year; ``path`` and
    ``row_no`` unchanged. Unknown hire-date text fails the job."""
    named = normalize_names(payroll, "payroll")
    text = [f.name for f in named.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in ("path", "initial_hire_date")]
    lowered = lower_strings(named, text)
    hired = parse_dates("initial_hire_date", HIRE_DATE_FORMATS, "hire date")
    return lowered.withColumn("initial_hire_date", hired).withColumn("hire_year", derive_year("initial_hire_date"))


def salary_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_payroll(read_table(spark, root, "payroll"))


def write_salary_table(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the cleaned payroll as headed CSV and as one workbook."""
    from tidystage.sinks.csv import csv_sink
    from tidystage.sinks.xlsx import write_workbook_table
    table = salary_table(spark, root)
    csv_sink(table, f"{out_dir}/salaries.csv")
    write_workbook_table(table.orderBy("path", "row_no"), f"{out_dir}/salaries.xlsx")
    return table


def lower_median(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Per group, the smallest value with at least half of the group's rows at or below it.

    Rows are first counted per ``(group, value)``; the running count is a window over those
    distinct values only.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counts.withColumn("_cum", F.sum("_k").over(w))
           .withColumn("_tot", F.sum("_k").over(Window.partitionBy(group))))
    return cum.groupBy(group).agg(F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col(value))).alias(name))


def salary_stats(table: DataFrame) -> DataFrame:
    base = table.groupBy("home_department").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("annual_base_salary").alias("mean_salary"),
        F.min("annual_base_salary").alias("min_salary"), F.max("annual_base_salary").alias("max_salary"),
        F.avg("fte").alias("mean_fte"))
    med = lower_median(table.where(F.col("annual_base_salary").isNotNull()), "home_department",
                       "annual_base_salary", "median_salary")
    return (base.join(med, base["home_department"].eqNullSafe(med["home_department"]), "left")
            .select(base["home_department"], "employees", "mean_salary", "median_salary",
                    "min_salary", "max_salary", "mean_fte"))


def department_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    return salary_stats(salary_table(spark, root))


def hire_years(table: DataFrame) -> DataFrame:
    return table.groupBy("hire_year").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("annual_base_salary").alias("mean_salary"),
        F.count_distinct("home_department").alias("departments"))


def hire_year_profile(spark: SparkSession, root: str) -> DataFrame:
    return hire_years(salary_table(spark, root))


SALARY_BAND_WIDTH = 10_000


def salary_bands(table: DataFrame, width: int = SALARY_BAND_WIDTH) -> DataFrame:
    """Rows per department and salary band ``[band_start, band_start + width)``.

    Bands are fixed-width and start at multiples of ``width`` (whole currency units), so
    histograms of different departments line up; a missing salary has a missing band. The
    count is a plain grouped count, combined on every mapper before the shuffle.
    """
    band = (F.floor(F.col("annual_base_salary") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (table.groupBy("home_department", band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("employees")))


def salary_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return salary_bands(salary_table(spark, root))


def salary_quartiles(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per department from the percentile sketch (rank error about 1 / accuracy)."""
    q = F.percentile_approx("annual_base_salary", [0.25, 0.5, 0.75], accuracy)
    return (table.groupBy("home_department")
            .agg(F.count(F.lit(1)).alias("employees"), q.alias("_q"))
            .select("home_department", "employees", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def salary_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return salary_quartiles(salary_table(spark, root))


def trend_fit(table: DataFrame) -> DataFrame:
    """Least-squares line of salary on hire year per department, with its R²."""
    used = table.where(F.col("hire_year").isNotNull() & F.col("home_department").isNotNull())
    y, x = F.col("annual_base_salary"), F.col("hire_year").cast("double")
    fitted = used.groupBy("home_department").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"),
        F.min("hire_year").alias("_lo"), F.max("hire_year").alias("_hi"))
    usable = (F.col("n") >= 3) & (F.col("_lo") < F.col("_hi"))
    return fitted.select("home_department", "n", *[F.when(usable, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")])


def salary_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return trend_fit(salary_table(spark, root))


# Shapes of the three accepted hire-date forms.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
MONTH_NAME_SHAPE = r"^[A-Za-z]{3} [0-9]{2}, [0-9]{4}$"


def date_forms(payroll: DataFrame) -> DataFrame:
    """Row counts and date ranges of each text form of the raw hire dates."""
    c = F.col("INITIAL_HIRE_DATE")
    iso = F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(US_SHAPE), F.try_to_date(c, "MM/dd/yyyy"))
    mon = F.when(c.rlike(MONTH_NAME_SHAPE), F.try_to_date(c, "MMM dd, yyyy"))
    form = (F.when(c.isNull() | (c == ""), "missing").when(iso.isNotNull(), "iso")
            .when(us.isNotNull(), "us").when(mon.isNotNull(), "month_name").otherwise("other"))
    parsed = F.coalesce(iso, us, mon)
    return (payroll.select(form.alias("form"), parsed.alias("_d"))
            .groupBy("form").agg(F.count(F.lit(1)).alias("rows"),
                                 F.min("_d").alias("first_date"), F.max("_d").alias("last_date")))


def hire_date_formats(spark: SparkSession, root: str) -> DataFrame:
    return date_forms(read_table(spark, root, "payroll"))


def repeated_rows(payroll: DataFrame) -> DataFrame:
    """Rows repeated within one workbook under different row numbers."""
    others = [c for c in payroll.columns if c != "row_no"]
    return (payroll.groupBy(*others)
            .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_list("row_no")).alias("row_nos"))
            .where(F.col("copies") >= 2)
            .select("path", "first_row_no", "EMPLOYEE_NAME", "copies", "row_nos"))


def payroll_repeats(spark: SparkSession, root: str) -> DataFrame:
    return repeated_rows(read_table(spark, root, "payroll"))


# ---------------------------------------------------------------- statements of the results in DuckDB SQL

SALARY_TABLE_SQL = """
WITH p AS (
    SELECT *, CASE WHEN INITIAL_HIRE_DATE IS NULL OR INITIAL_HIRE_DATE = '' THEN NULL
                   ELSE CAST(coalesce(try_strptime(INITIAL_HIRE_DATE, '%Y-%m-%d'),
                                      try_strptime(INITIAL_HIRE_DATE, '%m/%d/%Y'),
                                      try_strptime(INITIAL_HIRE_DATE, '%b %d, %Y')) AS DATE) END AS d
    FROM payroll
)
SELECT path, row_no, lower(EMPLOYEE_NAME) AS name, lower(EMPLOYEE_HOME_DEPARTMENT) AS home_department,
       lower(EMPLOYEE_JOB_TITLE) AS job_title, d AS initial_hire_date,
       EMPLOYEE_ANNUAL_BASE_SALARY AS annual_base_salary, EMPLOYEE_FTE AS fte, CAST(year(d) AS INTEGER) AS hire_year
FROM p
"""

DEPARTMENT_SALARY_STATS_SQL = f"""
WITH t AS ({SALARY_TABLE_SQL}),
k AS (SELECT home_department, annual_base_salary AS s, count(*) AS k FROM t
      WHERE annual_base_salary IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(k) OVER (PARTITION BY home_department ORDER BY s) AS cum,
             sum(k) OVER (PARTITION BY home_department) AS tot FROM k),
m AS (SELECT home_department, min(CASE WHEN cum * 2 >= tot THEN s END) AS median_salary FROM c GROUP BY ALL)
SELECT t.home_department, count(*) AS employees, avg(annual_base_salary) AS mean_salary,
       any_value(m.median_salary) AS median_salary, min(annual_base_salary) AS min_salary,
       max(annual_base_salary) AS max_salary, avg(fte) AS mean_fte
FROM t LEFT JOIN m ON t.home_department IS NOT DISTINCT FROM m.home_department
GROUP BY t.home_department
"""

SALARY_BAND_COUNTS_SQL = f"""
SELECT home_department, CAST(floor(annual_base_salary / {SALARY_BAND_WIDTH}) * {SALARY_BAND_WIDTH} AS BIGINT) AS band_start,
       count(*) AS employees
FROM ({SALARY_TABLE_SQL}) t GROUP BY ALL
"""

HIRE_YEAR_PROFILE_SQL = f"""
SELECT hire_year, count(*) AS employees, avg(annual_base_salary) AS mean_salary,
       count(DISTINCT home_department) AS departments
FROM ({SALARY_TABLE_SQL}) t GROUP BY hire_year
"""

SALARY_TREND_FIT_SQL = f"""
SELECT home_department, count(*) AS n,
       CASE WHEN count(*) >= 3 AND min(hire_year) < max(hire_year)
            THEN regr_slope(annual_base_salary, hire_year) END AS slope,
       CASE WHEN count(*) >= 3 AND min(hire_year) < max(hire_year)
            THEN regr_intercept(annual_base_salary, hire_year) END AS intercept,
       CASE WHEN count(*) >= 3 AND min(hire_year) < max(hire_year)
            THEN regr_r2(annual_base_salary, hire_year) END AS r2
FROM ({SALARY_TABLE_SQL}) t
WHERE hire_year IS NOT NULL AND home_department IS NOT NULL
GROUP BY home_department
"""

HIRE_DATE_FORMATS_SQL = r"""
WITH p AS (
    SELECT INITIAL_HIRE_DATE AS c,
           CASE WHEN regexp_matches(INITIAL_HIRE_DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(INITIAL_HIRE_DATE, '%Y-%m-%d') AS DATE) END AS iso,
           CASE WHEN regexp_matches(INITIAL_HIRE_DATE, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                THEN CAST(try_strptime(INITIAL_HIRE_DATE, '%m/%d/%Y') AS DATE) END AS us,
           CASE WHEN regexp_matches(INITIAL_HIRE_DATE, '^[A-Za-z]{3} [0-9]{2}, [0-9]{4}$')
                THEN CAST(try_strptime(INITIAL_HIRE_DATE, '%b %d, %Y') AS DATE) END AS mon
    FROM payroll
), f AS (
    SELECT CASE WHEN c IS NULL OR c = '' THEN 'missing' WHEN iso IS NOT NULL THEN 'iso'
                WHEN us IS NOT NULL THEN 'us' WHEN mon IS NOT NULL THEN 'month_name' ELSE 'other' END AS form,
           coalesce(iso, us, mon) AS d
    FROM p
)
SELECT form, count(*) AS rows, min(d) AS first_date, max(d) AS last_date FROM f GROUP BY form
"""

PAYROLL_REPEATS_SQL = """
SELECT path, min(row_no) AS first_row_no, EMPLOYEE_NAME, count(*) AS copies, list_sort(list(row_no)) AS row_nos
FROM payroll
GROUP BY path, EMPLOYEE_NAME, EMPLOYEE_HOME_DEPARTMENT, EMPLOYEE_JOB_TITLE, INITIAL_HIRE_DATE,
         EMPLOYEE_ANNUAL_BASE_SALARY, EMPLOYEE_FTE
HAVING count(*) >= 2
"""


def salary_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned payroll as headed CSV to a fresh folder and read it back typed."""
    from tidystage.session import fresh_dir
    from tidystage.sinks.csv import csv_sink, read_csv
    table = salary_table(spark, root)
    out = csv_sink(table, fresh_dir(spark, "salaries-csv"))
    return read_csv(spark, out, table.schema)
