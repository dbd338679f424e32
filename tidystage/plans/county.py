"""County dataset: cumulative daily counts rolled up per county, enriched with survey shares.

Flow: the daily table is lower-cased and rolled up to one row per ``(county, state)``
(greatest counts, latest date, county code of the first day), then left-joined to the survey
table on the county code. States of that table are profiled, the eligible ones are drawn at
random, and every recipient is dealt one whole state.

At scale the daily table is the only large input. The roll-up is one hash aggregation with
map-side partial aggregates, so a state holding a large share of rows is combined on the
mappers before its shuffle. Everything after the roll-up works on one row per county or per
state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.functions.dates import midnight_utc, strict_iso_date, utc_day
from tidystage.functions.text import normalize_names, prefix_names
from tidystage.operators.enrich import left_enrich
from tidystage.operators.profile import all_values, any_value, empty_columns, nonnull_profile
from tidystage.operators.quality import guard, problems
from tidystage.operators.reshape import cast_columns
from tidystage.operators.rollup import cumulative_rollup
from tidystage.operators.sampling import (deal_groups, draw_weighted, draw_weighted_distinct, draw_with_replacement,
                                          draw_without_replacement, pool_problems)
from tidystage.session import cut_lineage
from tidystage.sinks.csv import csv_sink
from tidystage.sources.csv import read_text_csv
from tidystage.sources.staging import read_url, stage_sources, staged_copy
from tidystage.sources.tables import read_table

# Survey answer columns as delivered, and their names in the county table.
SURVEY_ANSWERS = ["NEVER", "RARELY", "SOMETIMES", "FREQUENTLY", "ALWAYS"]
MASK_COLUMNS = ["masks_never", "masks_rarely", "masks_sometimes", "masks_frequently", "masks_always"]
NONNULL_COLUMNS = ["n_never", "n_rarely", "n_sometimes", "n_frequently", "n_always"]
MEAN_COLUMNS = ["mean_never", "mean_rarely", "mean_sometimes", "mean_frequently", "mean_always"]
COUNTY_COLUMNS = ["county", "state", "cases", "deaths", "last_record_on", "fips", *MASK_COLUMNS]

# Sources of the county table and the columns that their staged copies must have.
STAGED_COLUMNS = {"covid": ["date", "county", "state", "fips", "cases", "deaths"], "maskuse": ["COUNTYFP", *SURVEY_ANSWERS]}

UNKNOWN_COUNTY = "unknown"
MIN_ROWS = 15
DEFAULT_RECIPIENTS = 30
DEFAULT_SEED = 42


# ---------------------------------------------------------------- county table

def standardize_daily(daily: DataFrame) -> DataFrame:
    """Lower-case county and state, parse the date strictly, drop the ``unknown`` county."""
    arrival = F.col("loaded_at") if "loaded_at" in daily.columns else F.lit(None).cast("timestamp")
    return (daily.select(F.lower("county").alias("county"), F.lower("state").alias("state"),
                         strict_iso_date("date").alias("date"), "fips", "cases", "deaths",
                         arrival.alias("loaded_at"))
            .where(F.col("county") != UNKNOWN_COUNTY))


def first_seen() -> Column:
    """Order of observation as one ``bigint``: the reported date, then arrival time within it.

    The high bits hold the day number and the low 42 bits the arrival delay after midnight of
    that day in milliseconds (clamped to 0 .. 2^42 - 1, about 139 years). One fixed-width
    ordering value keeps ``min_by`` inside Spark's hash aggregation; a struct ordering would
    force a sort-based aggregate.
    """
    day = F.unix_date(F.col("date")).cast("bigint")
    midnight_ms = day * 86_400_000
    arrival_ms = F.coalesce(F.unix_millis(F.col("loaded_at")), midnight_ms)
    delay = F.least(F.greatest(arrival_ms - midnight_ms, F.lit(0)), F.lit((1 << 42) - 1))
    return F.shiftleft(day, 42) + delay


def first_by_code() -> Column:
    """Order of observation without arrival times: the reported date, then the county code, nulls last."""
    return F.shiftleft(F.unix_date(F.col("date")).cast("bigint"), 42) + F.coalesce("fips", F.lit((1 << 42) - 1))


def roll_up_counties(daily: DataFrame, keep_first_date: bool = False) -> DataFrame:
    """One row per lower-cased ``(county, state)``: greatest cases and deaths, latest date,
    and the county code of the earliest-dated row (NULL if that row has none).

    Rows sharing the earliest date are ordered by arrival, so the code comes from the first
    delivery of the first day; in a table without ``loaded_at``, the smallest code counts. With
    ``keep_first_date`` the ordering value is kept as ``first_seen`` so that partial roll-ups can be
    merged later.
    """
    order = first_seen() if "loaded_at" in daily.columns else first_by_code()
    std = standardize_daily(daily).withColumn("first_seen", order)
    out = cumulative_rollup(
        std, ["county", "state"],
        maxima={"cases": "cases", "deaths": "deaths", "last_record_on": "date"},
        firsts={"fips": ("fips", "first_seen")},
        minima={"first_seen": "first_seen"} if keep_first_date else None)
    cols = ["county", "state", "cases", "deaths", "last_record_on", "fips"]
    return out.select(*cols, *(["first_seen"] if keep_first_date else []))


def standardize_survey(mask_use: DataFrame) -> DataFrame:
    """Survey table with normalised names: ``fips`` and the ``masks_`` share columns.

    The county code must be a whole number; a fractional or non-numeric code raises.
    """
    named = normalize_names(mask_use, "survey")
    named = prefix_names(named, "masks_", keep=["fips"])
    typed = cast_columns(named, {"fips": "int", **{c: "float" for c in MASK_COLUMNS}})
    return typed.select("fips", *MASK_COLUMNS)


def attach_survey(counties: DataFrame, survey: DataFrame) -> DataFrame:
    """Left-join survey shares by county code; unmatched or code-less counties get NULL shares."""
    return left_enrich(counties, survey, "fips", "fips").select(*COUNTY_COLUMNS)


def build_county_table(daily: DataFrame, mask_use: DataFrame) -> DataFrame:
    return attach_survey(roll_up_counties(daily), standardize_survey(mask_use))


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "county_daily"), read_table(spark, root, "mask_use")


def county_rollup(spark: SparkSession, root: str) -> DataFrame:
    return roll_up_counties(read_table(spark, root, "county_daily"))


def county_table(spark: SparkSession, root: str) -> DataFrame:
    return build_county_table(*read_inputs(spark, root))


def stored_county_table(spark: SparkSession, root: str) -> DataFrame:
    """The county table computed once and read back from the checkpoint folder, for jobs that
    use it several times (profiles, draws, dealing)."""
    return cut_lineage(county_table(spark, root))


def staged_inputs(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """The daily counts and the survey from their latest staged copies; raises if one was never staged."""
    daily, masks = (read_text_csv(spark, staged_copy(spark, raw_dir, name)) for name in STAGED_COLUMNS)

    def number(c: str, *kinds: str) -> Column:
        cell = F.when(F.col(c) != "", F.col(c))
        for kind in kinds:
            cell = cell.cast(kind)
        return cell.alias(c)

    arrival = [number("loaded_at", "timestamp")] if "loaded_at" in daily.columns else []
    return (daily.select("date", "county", "state", number("fips", "double", "bigint"), number("cases", "bigint"),
                         number("deaths", "double", "bigint"), *arrival),  # whole numbers may be written as 12.0
            masks.select(number("COUNTYFP", "bigint"), *[number(c, "double") for c in SURVEY_ANSWERS]))


def refresh_county_table(spark: SparkSession, sources: Mapping[str, str], raw_dir: str, out_dir: str,
                         read: Callable[[str], Iterable[bytes]] = read_url) -> tuple[DataFrame, DataFrame]:
    """Download the sources, stage them, and build and write the county table from the staged copies.

    Returns the table and the report of the sources. A source that fails keeps its earlier copy, from
    which the table is then built; without any copy the job fails before it writes a table.
    """
    report = stage_sources(spark, sources, raw_dir, read, STAGED_COLUMNS)
    table = cut_lineage(build_county_table(*staged_inputs(spark, raw_dir)))
    csv_sink(table, out_dir)
    return table, report


def survey_table(spark: SparkSession, root: str) -> DataFrame:
    return standardize_survey(read_table(spark, root, "mask_use"))


def write_county_table(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Build the county table and write it as headed CSV; returns the table."""
    table = county_table(spark, root)
    csv_sink(table, out_dir)
    return table


# ---------------------------------------------------------------- state profiles

def state_profile(table: DataFrame) -> DataFrame:
    """Rows and non-NULL survey counts per state of the county table."""
    return nonnull_profile(table, ["state"], dict(zip(NONNULL_COLUMNS, MASK_COLUMNS)))


def eligibility(table: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Every state numbered in sorted order, with its row count and whether it may be dealt:
    at least ``min_rows`` rows and some survey value in any of the five columns."""
    number = (F.row_number().over(Window.orderBy("state")) - 1).cast("int")  # one row per state
    return (state_profile(table).withColumn("state_no", number).where(F.col("state").isNotNull())
            .select("state", "state_no", "rows",
                    ((F.col("rows") >= min_rows) & any_value(NONNULL_COLUMNS)).alias("eligible")))


def eligible_pool(table: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    prof = state_profile(table)
    return prof.where((F.col("rows") >= min_rows) & any_value(NONNULL_COLUMNS)).select("state", "rows")


def gate_violations(table: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """``(state, column, eligible)`` for each survey column with no value in that state."""
    prof = state_profile(table)
    empty = empty_columns(prof, ["state"], dict(zip(NONNULL_COLUMNS, MASK_COLUMNS)))
    flags = prof.select("state", ((F.col("rows") >= min_rows) & any_value(NONNULL_COLUMNS)).alias("eligible"))
    return empty.join(flags, "state").select("state", "column", "eligible")


def eligible_states(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> DataFrame:
    return eligibility(county_table(spark, root), min_rows)


def state_gate_violations(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> DataFrame:
    return gate_violations(county_table(spark, root), min_rows)


def nonnull_profile_by_state(spark: SparkSession, root: str) -> DataFrame:
    return state_profile(county_table(spark, root)).select("state", "rows", *NONNULL_COLUMNS)


def totals_by_state(table: DataFrame) -> DataFrame:
    return table.groupBy("state").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        F.count_if(F.col("deaths").isNull()).cast("bigint").alias("counties_without_deaths"),
        F.max("last_record_on").alias("last_record_on"), F.count("fips").alias("with_fips"))


def state_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals_by_state(county_table(spark, root))


def mask_means_by_state(table: DataFrame) -> DataFrame:
    surveyed = F.lit(False)
    for c in MASK_COLUMNS:
        surveyed = surveyed | F.col(c).isNotNull()
    return table.groupBy("state").agg(
        F.count(F.lit(1)).alias("counties"), F.count_if(surveyed).cast("bigint").alias("surveyed"),
        *[F.avg(c).alias(m) for c, m in zip(MASK_COLUMNS, MEAN_COLUMNS)])


def state_mask_means(spark: SparkSession, root: str) -> DataFrame:
    return mask_means_by_state(county_table(spark, root))


# ---------------------------------------------------------------- draws and dealing

def draws_from_table(table: DataFrame, n: int, seed: int | str, min_rows: int = MIN_ROWS,
                     how: str = "uniform", checked: bool = True) -> DataFrame:
    """``n`` draws of eligible states; ``checked`` guards the result against an empty pool (use
    ``checked=False`` when the draws feed further steps, and guard the final output instead)."""
    pool = eligible_pool(table, min_rows)
    if how == "uniform":
        return draw_with_replacement(pool, "state", n, seed, checked)
    if how == "distinct":
        return draw_without_replacement(pool, "state", n, seed, checked)
    if how == "weighted":
        return draw_weighted(pool, "state", "rows", n, seed, checked)
    raise ValueError(f"unknown draw method {how!r}")


def draw_problems(table: DataFrame, n: int, min_rows: int = MIN_ROWS, how: str = "uniform") -> DataFrame:
    return pool_problems(eligible_pool(table, min_rows), "state", n if how == "distinct" else None)


def draw_groups(spark: SparkSession, root: str, n: int = DEFAULT_RECIPIENTS,
                seed: int | str = DEFAULT_SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    return draws_from_table(stored_county_table(spark, root), n, seed, min_rows, "uniform")


def draw_groups_without_replacement(spark: SparkSession, root: str, n: int = 2,
                                    seed: int | str = DEFAULT_SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    return draws_from_table(stored_county_table(spark, root), n, seed, min_rows, "distinct")


def draw_groups_weighted(spark: SparkSession, root: str, n: int = DEFAULT_RECIPIENTS,
                         seed: int | str = DEFAULT_SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    return draws_from_table(stored_county_table(spark, root), n, seed, min_rows, "weighted")


def completeness_violations(table: DataFrame, draws: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """``(sample_id, column, state)`` for each drawn sample with a survey column lacking values.

    A sample holds exactly its state's rows, so the check runs on the per-state profile joined
    to the draws rather than on the dealt rows.
    """
    viol = gate_violations(table, min_rows).select("state", "column")
    return (draws.join(viol, "state")
            .select(F.col("draw_id").alias("sample_id"), "column", "state"))


def deal_states(table: DataFrame, n: int, seed: int | str, min_rows: int = MIN_ROWS) -> tuple[DataFrame, DataFrame]:
    """``(samples, violations)``: every drawn state's rows under its ``sample_id``, and the
    completeness violations of the draws. See ``dealing_problems`` for everything that stops a run."""
    draws = draws_from_table(table, n, seed, min_rows, "uniform", checked=False)
    samples = deal_groups(table, draws, "state", n).select("sample_id", *COUNTY_COLUMNS)
    return samples, completeness_violations(table, draws, min_rows)


def dealing_problems(table: DataFrame, violations: DataFrame, n: int, min_rows: int = MIN_ROWS) -> DataFrame:
    """Everything that stops a dealing run: an empty pool, or a sample with an empty survey column."""
    msg = F.concat(F.lit("sample "), F.col("sample_id").cast("string"), F.lit(" ("), F.col("state"),
                   F.lit(") has no value in "), F.col("column"))
    return problems(violations, msg).unionByName(draw_problems(table, n, min_rows))


def state_samples(spark: SparkSession, root: str, n: int = DEFAULT_RECIPIENTS,
                  seed: int | str = DEFAULT_SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    """The dealt table; evaluating it fails when a drawn sample fails the completeness gate."""
    table = stored_county_table(spark, root)
    samples, violations = deal_states(table, n, seed, min_rows)
    return guard(samples, dealing_problems(table, violations, n, min_rows))


def sample_completeness(spark: SparkSession, root: str, n: int = DEFAULT_RECIPIENTS,
                        seed: int | str = DEFAULT_SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    table = stored_county_table(spark, root)
    draws = draws_from_table(table, n, seed, min_rows, "uniform", checked=False)
    return guard(completeness_violations(table, draws, min_rows), draw_problems(table, n, min_rows))


# ---------------------------------------------------------------- survey audits

def match_audit(counties: DataFrame, survey: DataFrame) -> DataFrame:
    """Outcome counts of the county-code join, from one full outer join."""
    spark = counties.sparkSession
    left = counties.select(F.col("fips").alias("_l"), F.lit(True).alias("_left"))
    right = survey.select(F.col("fips").alias("_r"), F.lit(True).alias("_right"))
    joined = left.join(right, F.col("_l") == F.col("_r"), "full_outer")
    outcome = (F.when(F.col("_left").isNull(), "unused_survey_row")
               .when(F.col("_l").isNull(), "null_fips")
               .when(F.col("_right").isNull(), "no_survey_row")
               .otherwise("matched"))
    counted = joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    every = spark.createDataFrame([(o,) for o in ("matched", "null_fips", "no_survey_row", "unused_survey_row")],
                                  "outcome string")
    return (every.join(counted, "outcome", "left")
            .select("outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def survey_match_audit(spark: SparkSession, root: str) -> DataFrame:
    daily, masks = read_inputs(spark, root)
    return match_audit(roll_up_counties(daily), standardize_survey(masks))


def share_problems(mask_use: DataFrame, tolerance: float = 0.01) -> DataFrame:
    shares = [F.col(c) for c in SURVEY_ANSWERS]
    nulls = sum((s.isNull().cast("int") for s in shares[1:]), shares[0].isNull().cast("int"))
    total = F.coalesce(shares[0], F.lit(0.0))
    for s in shares[1:]:
        total = total + F.coalesce(s, F.lit(0.0))
    share_sum = F.when(nulls < len(shares), total)
    out_of_range = F.lit(False)
    for s in shares:
        out_of_range = out_of_range | (s < 0) | (s > 1)
    reason = (F.when(nulls > 0, "null_share").when(out_of_range, "out_of_range")
              .when(F.abs(total - 1.0) > tolerance, "bad_sum"))
    return (mask_use.select(F.col("COUNTYFP").alias("fips"), nulls.cast("int").alias("nulls"),
                            share_sum.alias("share_sum"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def survey_share_check(spark: SparkSession, root: str) -> DataFrame:
    return share_problems(read_table(spark, root, "mask_use"))


# ---------------------------------------------------------------- daily-count audits

def keyed_daily(daily: DataFrame) -> DataFrame:
    """Daily rows with lower-cased keys and a parsed date, without the ``unknown`` county."""
    return (daily.select(F.lower("county").alias("county"), F.lower("state").alias("state"),
                         strict_iso_date("date").alias("date"), "fips", "cases", "deaths", "loaded_at")
            .where(F.col("county") != UNKNOWN_COUNTY))


def fips_gaps_of(daily: DataFrame) -> DataFrame:
    return (keyed_daily(daily).groupBy("county", "state")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fips").isNull()).cast("bigint").alias("null_rows"),
                 F.min("fips").alias("known_fips"), F.min_by("fips", first_seen()).alias("kept_fips"))
            .where(F.col("null_rows") > 0))


def fips_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fips_gaps_of(read_table(spark, root, "county_daily"))


def regressions_of(daily: DataFrame) -> DataFrame:
    """Days whose greatest cases fall below the greatest cases of any earlier day of the county.

    Rows are first reduced to one per county and day; the running maximum is then a window
    over each county's days, which is bounded by the number of reporting days.
    """
    per_day = keyed_daily(daily).groupBy("county", "state", "date").agg(F.max("cases").alias("day_cases"))
    earlier = (Window.partitionBy("county", "state").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (per_day.withColumn("prior_max", F.max("day_cases").over(earlier))
            .where(F.col("day_cases") < F.col("prior_max"))
            .select("county", "state", "date", "day_cases", "prior_max"))


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    return regressions_of(read_table(spark, root, "county_daily"))


def repeats_of(daily: DataFrame) -> DataFrame:
    """Rows that are equal in every column, with their number.

    Few rows repeat, so counting before the shuffle would only fill the readers' memory.
    """
    cols = daily.columns
    return daily.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def daily_repeats(spark: SparkSession, root: str) -> DataFrame:
    return repeats_of(read_table(spark, root, "county_daily"))


def latest_daily(daily: DataFrame) -> DataFrame:
    """One row per ``(date, county, state)`` from the latest delivery.

    Ties on ``loaded_at`` go to the greatest cases, then deaths, then county code, NULL lowest.
    ``max_by`` on a struct keeps this a partial-aggregating hash aggregation.
    """
    keyed = keyed_daily(daily)
    order = F.struct("loaded_at", "cases", "deaths", "fips")
    picked = keyed.groupBy("date", "county", "state").agg(
        F.max_by(F.struct("fips", "cases", "deaths", "loaded_at"), order).alias("_row"))
    return picked.select("date", "county", "state", "_row.fips", "_row.cases", "_row.deaths", "_row.loaded_at")


def daily_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_daily(read_table(spark, root, "county_daily"))


def write_daily_latest(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the clean daily table as Parquet partitioned by date."""
    (latest_daily(read_table(spark, root, "county_daily"))
     .repartition("date").write.mode("overwrite").partitionBy("date").parquet(out_dir))


def late_rows_of(daily: DataFrame, lateness_days: int = 2) -> DataFrame:
    day = strict_iso_date("date")
    due = midnight_utc(F.date_add(day, lateness_days))
    delay = F.datediff(utc_day(F.col("loaded_at")), day)
    return (daily.groupBy(F.lower("state").alias("state"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("loaded_at") >= due).cast("bigint").alias("late_rows"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def late_reports(spark: SparkSession, root: str, lateness_days: int = 2) -> DataFrame:
    return late_rows_of(read_table(spark, root, "county_daily"), lateness_days)


def approx_counties(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct counties and county codes per state.

    A relative standard deviation of 1% keeps every estimate well inside 5% of the exact count;
    the sketch is mergeable, so its memory per state is fixed however many rows arrive.
    """
    keyed = keyed_daily(daily)
    return keyed.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("county", rsd).cast("bigint").alias("est_counties"),
        F.approx_count_distinct("fips", rsd).cast("bigint").alias("fips_counties"))


def distinct_counties_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx_counties(read_table(spark, root, "county_daily"))


# ---------------------------------------------------------------- statements of the results in DuckDB SQL

_DAILY_KEYED_SQL = """
    SELECT lower(county) AS county, lower(state) AS state, CAST(date AS DATE) AS date,
           fips, cases, deaths, loaded_at
    FROM county_daily WHERE lower(county) <> 'unknown'
"""

COUNTY_ROLLUP_SQL = f"""
SELECT county, state, max(cases) AS cases, max(deaths) AS deaths, max(date) AS last_record_on,
       arg_min_null(fips, {{'d': date, 'l': loaded_at}}) AS fips
FROM ({_DAILY_KEYED_SQL}) d GROUP BY county, state
"""

SURVEY_TABLE_SQL = """
SELECT COUNTYFP AS fips, NEVER AS masks_never, RARELY AS masks_rarely, SOMETIMES AS masks_sometimes,
       FREQUENTLY AS masks_frequently, ALWAYS AS masks_always
FROM mask_use
"""

COUNTY_TABLE_SQL = f"""
SELECT r.county, r.state, r.cases, r.deaths, r.last_record_on, r.fips,
       s.masks_never, s.masks_rarely, s.masks_sometimes, s.masks_frequently, s.masks_always
FROM ({COUNTY_ROLLUP_SQL}) r LEFT JOIN ({SURVEY_TABLE_SQL}) s ON r.fips = s.fips
"""

# The same without arrival times: of the earliest day's codes, the smallest counts.
COUNTY_TABLE_BY_CODE_SQL = COUNTY_TABLE_SQL.replace("'l': loaded_at", "'l': coalesce(fips, 4398046511103)")

_STATE_PROFILE_SQL = f"""
SELECT state, count(*) AS rows,
       count(masks_never) AS n_never, count(masks_rarely) AS n_rarely, count(masks_sometimes) AS n_sometimes,
       count(masks_frequently) AS n_frequently, count(masks_always) AS n_always
FROM ({COUNTY_TABLE_SQL}) t GROUP BY state
"""

NONNULL_PROFILE_SQL = _STATE_PROFILE_SQL

ELIGIBLE_STATES_SQL = f"""
SELECT state, CAST(row_number() OVER (ORDER BY state) - 1 AS INTEGER) AS state_no, rows,
       rows >= {MIN_ROWS} AND n_never + n_rarely + n_sometimes + n_frequently + n_always >= 1 AS eligible
FROM ({_STATE_PROFILE_SQL}) p
"""

STATE_GATE_VIOLATIONS_SQL = f"""
WITH p AS ({_STATE_PROFILE_SQL}),
u AS (
    SELECT state, 'masks_never' AS "column", n_never AS n FROM p
    UNION ALL SELECT state, 'masks_rarely', n_rarely FROM p
    UNION ALL SELECT state, 'masks_sometimes', n_sometimes FROM p
    UNION ALL SELECT state, 'masks_frequently', n_frequently FROM p
    UNION ALL SELECT state, 'masks_always', n_always FROM p
)
SELECT u.state, u."column",
       p.rows >= {MIN_ROWS} AND p.n_never + p.n_rarely + p.n_sometimes + p.n_frequently + p.n_always >= 1 AS eligible
FROM u JOIN p USING (state) WHERE u.n = 0
"""

_POOL_SQL = f"""
SELECT state, rows, row_number() OVER (ORDER BY state) - 1 AS pool_no, count(*) OVER () AS m
FROM ({_STATE_PROFILE_SQL}) p
WHERE rows >= {MIN_ROWS} AND n_never + n_rarely + n_sometimes + n_frequently + n_always >= 1
"""


def _hash_sql(seed: int | str, key_sql: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 15))::BIGINT"


def draw_groups_sql(n: int = DEFAULT_RECIPIENTS, seed: int | str = DEFAULT_SEED) -> str:
    return f"""
    WITH pool AS ({_POOL_SQL}),
    draws AS (SELECT CAST(i AS INTEGER) AS draw_id, {_hash_sql(seed, 'i')} AS h FROM range({n}) t(i))
    SELECT d.draw_id, p.state FROM draws d JOIN pool p ON p.pool_no = d.h % p.m
    """


def draw_groups_without_replacement_sql(n: int = 2, seed: int | str = DEFAULT_SEED) -> str:
    return f"""
    WITH pool AS ({_POOL_SQL}),
    ranked AS (SELECT state, CAST(row_number() OVER (ORDER BY {_hash_sql(seed, 'state')}, state) - 1 AS INTEGER)
                          AS draw_id FROM pool)
    SELECT draw_id, state FROM ranked WHERE draw_id < {n}
    """


def draw_groups_weighted_sql(n: int = DEFAULT_RECIPIENTS, seed: int | str = DEFAULT_SEED) -> str:
    return f"""
    WITH pool AS ({_POOL_SQL}),
    cum AS (SELECT state, sum(rows) OVER (ORDER BY state ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
                   rows FROM pool),
    tot AS (SELECT sum(rows) AS total FROM pool),
    draws AS (SELECT CAST(i AS INTEGER) AS draw_id, {_hash_sql(seed, 'i')} % (SELECT total FROM tot) AS t
              FROM range({n}) r(i))
    SELECT d.draw_id, c.state FROM draws d JOIN cum c ON c.hi - c.rows <= d.t AND d.t < c.hi
    """


def state_samples_sql(n: int = DEFAULT_RECIPIENTS, seed: int | str = DEFAULT_SEED) -> str:
    return f"""
    SELECT d.draw_id AS sample_id, t.*
    FROM ({draw_groups_sql(n, seed)}) d JOIN ({COUNTY_TABLE_SQL}) t ON t.state = d.state
    """


def sample_completeness_sql(n: int = DEFAULT_RECIPIENTS, seed: int | str = DEFAULT_SEED) -> str:
    return f"""
    SELECT d.draw_id AS sample_id, v."column", v.state
    FROM ({draw_groups_sql(n, seed)}) d JOIN ({STATE_GATE_VIOLATIONS_SQL}) v ON v.state = d.state
    """


STATE_TOTALS_SQL = f"""
SELECT state, count(*) AS counties, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE deaths IS NULL) AS counties_without_deaths,
       max(last_record_on) AS last_record_on, count(fips) AS with_fips
FROM ({COUNTY_TABLE_SQL}) t GROUP BY state
"""

STATE_MASK_MEANS_SQL = f"""
SELECT state, count(*) AS counties,
       count(*) FILTER (WHERE masks_never IS NOT NULL OR masks_rarely IS NOT NULL OR masks_sometimes IS NOT NULL
                        OR masks_frequently IS NOT NULL OR masks_always IS NOT NULL) AS surveyed,
       avg(masks_never) AS mean_never, avg(masks_rarely) AS mean_rarely, avg(masks_sometimes) AS mean_sometimes,
       avg(masks_frequently) AS mean_frequently, avg(masks_always) AS mean_always
FROM ({COUNTY_TABLE_SQL}) t GROUP BY state
"""

SURVEY_MATCH_AUDIT_SQL = f"""
WITH c AS ({COUNTY_ROLLUP_SQL}),
o AS (
    SELECT CASE WHEN c.fips IS NULL THEN 'null_fips'
                WHEN EXISTS (SELECT 1 FROM mask_use m WHERE m.COUNTYFP = c.fips) THEN 'matched'
                ELSE 'no_survey_row' END AS outcome FROM c
    UNION ALL
    SELECT 'unused_survey_row' FROM mask_use m WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.fips = m.COUNTYFP)
),
k AS (SELECT * FROM (VALUES ('matched'), ('null_fips'), ('no_survey_row'), ('unused_survey_row')) v(outcome))
SELECT k.outcome, (SELECT count(*) FROM o WHERE o.outcome = k.outcome) AS rows FROM k
"""

SURVEY_SHARE_CHECK_SQL = """
WITH s AS (
    SELECT COUNTYFP AS fips,
           CAST((NEVER IS NULL)::INT + (RARELY IS NULL)::INT + (SOMETIMES IS NULL)::INT
                + (FREQUENTLY IS NULL)::INT + (ALWAYS IS NULL)::INT AS INTEGER) AS nulls,
           coalesce(NEVER, 0.0) + coalesce(RARELY, 0.0) + coalesce(SOMETIMES, 0.0)
                + coalesce(FREQUENTLY, 0.0) + coalesce(ALWAYS, 0.0) AS total,
           NEVER < 0 OR NEVER > 1 OR RARELY < 0 OR RARELY > 1 OR SOMETIMES < 0 OR SOMETIMES > 1
                OR FREQUENTLY < 0 OR FREQUENTLY > 1 OR ALWAYS < 0 OR ALWAYS > 1 AS oor
    FROM mask_use
), r AS (
    SELECT fips, nulls, CASE WHEN nulls < 5 THEN total END AS share_sum,
           CASE WHEN nulls > 0 THEN 'null_share' WHEN oor THEN 'out_of_range'
                WHEN abs(total - 1.0) > 0.01 THEN 'bad_sum' END AS reason
    FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

FIPS_GAPS_SQL = f"""
SELECT county, state, count(*) AS rows, count(*) FILTER (WHERE fips IS NULL) AS null_rows,
       min(fips) AS known_fips, arg_min_null(fips, {{'d': date, 'l': loaded_at}}) AS kept_fips
FROM ({_DAILY_KEYED_SQL}) d GROUP BY county, state HAVING count(*) FILTER (WHERE fips IS NULL) > 0
"""

COUNTER_REGRESSIONS_SQL = f"""
WITH p AS (SELECT county, state, date, max(cases) AS day_cases FROM ({_DAILY_KEYED_SQL}) d GROUP BY ALL),
w AS (SELECT *, max(day_cases) OVER (PARTITION BY county, state ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM p)
SELECT county, state, date, day_cases, prior_max FROM w WHERE day_cases < prior_max
"""

DAILY_REPEATS_SQL = """
SELECT date, county, state, fips, cases, deaths, loaded_at, count(*) AS copies
FROM county_daily GROUP BY ALL HAVING count(*) >= 2
"""

DAILY_LATEST_SQL = f"""
SELECT date, county, state, fips, cases, deaths, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY date, county, state
                                 ORDER BY loaded_at DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST,
                                          fips DESC NULLS LAST) AS rn
    FROM ({_DAILY_KEYED_SQL}) d
) WHERE rn = 1
"""

LATE_REPORTS_SQL = """
SELECT lower(state) AS state, count(*) AS rows,
       count(*) FILTER (WHERE timezone('UTC', loaded_at) >= CAST(date AS DATE) + INTERVAL 2 DAY) AS late_rows,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - CAST(date AS DATE)) AS INTEGER) AS max_delay_days
FROM county_daily GROUP BY 1
"""


# ---------------------------------------------------------------- survey clusters

def survey_clusters(mask_use: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means clusters of counties by their five answer shares (Spark ML, distributed).

    Missing shares are filled with the column mean first, so every county is assigned; the
    output keeps the delivered shares, marks filled rows, and gives the distance to the centre.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    filled = [f"_{c}" for c in SURVEY_ANSWERS]
    imputer = Imputer(inputCols=SURVEY_ANSWERS, outputCols=filled, strategy="mean")
    assembler = VectorAssembler(inputCols=filled, outputCol="_features")
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[imputer, assembler, kmeans]).fit(mask_use)
    centres = model.stages[-1].clusterCenters()
    spark = mask_use.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                      "cluster int, _centre array<double>")
    scored = model.transform(mask_use).withColumn("cluster", F.col("cluster").cast("int"))
    feats = vector_to_array("_features")
    dist = F.sqrt(F.aggregate(F.zip_with(feats, F.col("_centre"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    nulls = F.lit(False)
    for c in SURVEY_ANSWERS:
        nulls = nulls | F.col(c).isNull()
    return (scored.join(F.broadcast(centre_df), "cluster")
            .select(F.col("COUNTYFP").alias("fips"), "cluster", *[F.col(c).alias(c.lower()) for c in SURVEY_ANSWERS],
                    nulls.alias("imputed"), dist.alias("distance")))


def mask_use_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return survey_clusters(read_table(spark, root, "mask_use"), k)


# ---------------------------------------------------------------- files for recipients

def write_samples(samples: DataFrame, violations: DataFrame, out_dir: str, prefix: str = "CV") -> DataFrame:
    """Gate, then one CSV and one workbook per sample; returns the CSV manifest."""
    from tidystage.operators.quality import require_empty
    from tidystage.sinks.csv import csv_fanout_sink
    from tidystage.sinks.xlsx import workbook_fanout_sink
    require_empty(violations, "dealing stopped before writing anything")
    manifest = csv_fanout_sink(samples, out_dir, prefix, order_by=("state", "county"))
    workbook_fanout_sink(samples, out_dir, prefix, order_by=("state", "county")).collect()
    return manifest


def deal_state_files(spark: SparkSession, root: str, out_dir: str, n: int, seed: int | str = DEFAULT_SEED,
                     stage_first: bool = False, sources: dict[str, str] | None = None,
                     min_rows: int = MIN_ROWS) -> DataFrame:
    """The dealing job: optionally stage the sources first, build the county table, draw ``n``
    states, gate completeness, and write ``CV_<i>.csv`` and ``CV_<i>.xlsx`` per recipient."""
    if stage_first:
        if not sources:
            raise ValueError("staging needs the source locations")
        raw = f"{root.rstrip('/')}/raw"
        failed = stage_sources(spark, sources, raw, columns=STAGED_COLUMNS).where("error IS NOT NULL").collect()
        if failed:
            raise RuntimeError("staging failed: " + "; ".join(f"{r['name']}: {r.error}" for r in failed))
        daily, masks = staged_inputs(spark, raw)
    else:
        daily, masks = read_inputs(spark, root)
    table = cut_lineage(build_county_table(daily, masks))
    samples, violations = deal_states(table, n, seed, min_rows)
    return write_samples(samples, dealing_problems(table, violations, n, min_rows), out_dir)


def csv_fanout_sink(spark: SparkSession, root: str, n: int = DEFAULT_RECIPIENTS,
                    seed: int | str = DEFAULT_SEED, prefix: str = "CV") -> DataFrame:
    """Each dealt sample as its own headed CSV file; returns ``(sample_id, file, rows)``."""
    from tidystage.session import fresh_dir
    from tidystage.sinks.csv import csv_fanout_sink as fanout
    from tidystage.operators.quality import require_empty
    table = stored_county_table(spark, root)
    samples, violations = deal_states(table, n, seed)
    require_empty(dealing_problems(table, violations, n), "dealing stopped before writing anything")
    return fanout(samples, fresh_dir(spark, "csv-fanout"), prefix, order_by=("state", "county"))


def xlsx_fanout_sink(spark: SparkSession, root: str, n: int = DEFAULT_RECIPIENTS,
                     seed: int | str = DEFAULT_SEED, prefix: str = "CV") -> DataFrame:
    """Each dealt sample as its own workbook; returns ``(sample_id, file, rows)``."""
    from tidystage.session import fresh_dir
    from tidystage.sinks.xlsx import workbook_fanout_sink
    from tidystage.operators.quality import require_empty
    table = stored_county_table(spark, root)
    samples, violations = deal_states(table, n, seed)
    require_empty(dealing_problems(table, violations, n), "dealing stopped before writing anything")
    return workbook_fanout_sink(samples, fresh_dir(spark, "xlsx-fanout"), prefix, order_by=("state", "county"))


# ---------------------------------------------------------------- daily new counts

def increments_of(daily: DataFrame) -> DataFrame:
    """New cases and deaths per county and day from the cumulative counters.

    A day's level is its greatest reported value; the new count is the rise of that level over
    the greatest level of any earlier day, never negative, so repeats, late rows and downward
    revisions add nothing. The running maximum is a window over one county's days.
    """
    per_day = keyed_daily(daily).groupBy("county", "state", "date").agg(
        F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
    earlier = Window.partitionBy("county", "state").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    prior_c, prior_d = F.max("cases").over(earlier), F.max("deaths").over(earlier)
    return per_day.select(
        "county", "state", "date",
        F.greatest(F.col("cases") - F.coalesce(prior_c, F.lit(0)), F.lit(0)).alias("new_cases"),
        F.when(F.col("deaths").isNotNull(),
               F.greatest(F.col("deaths") - F.coalesce(prior_d, F.lit(0)), F.lit(0))).alias("new_deaths"))


def daily_increments(spark: SparkSession, root: str) -> DataFrame:
    return increments_of(read_table(spark, root, "county_daily"))


def weekly_by_state(increments: DataFrame) -> DataFrame:
    """New cases and deaths per state and calendar week (weeks start on Monday).

    Sums the daily county increments, so a state's weekly counts add up to its counties'
    latest totals over all weeks; ``county_days`` counts the county-days behind each week.
    Both steps aggregate partially before their shuffles, so a large state is combined on
    every mapper first.
    """
    week = F.date_trunc("week", F.col("date")).cast("date")
    return (increments.groupBy("state", week.alias("week_start"))
            .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
                 F.count(F.lit(1)).alias("county_days")))


def weekly_state_increments(spark: SparkSession, root: str) -> DataFrame:
    return weekly_by_state(daily_increments(spark, root))


DAILY_INCREMENTS_SQL = f"""
WITH p AS (SELECT county, state, date, max(cases) AS cases, max(deaths) AS deaths
           FROM ({_DAILY_KEYED_SQL}) d GROUP BY ALL),
w AS (SELECT *, max(cases) OVER e AS pc, max(deaths) OVER e AS pd FROM p
      WINDOW e AS (PARTITION BY county, state ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT county, state, date, greatest(cases - coalesce(pc, 0), 0) AS new_cases,
       CASE WHEN deaths IS NOT NULL THEN greatest(deaths - coalesce(pd, 0), 0) END AS new_deaths
FROM w
"""

WEEKLY_STATE_INCREMENTS_SQL = f"""
SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, count(*) AS county_days
FROM ({DAILY_INCREMENTS_SQL}) i GROUP BY ALL
"""


# ---------------------------------------------------------------- weeks of a state

def weeks_by_state(increments: DataFrame) -> DataFrame:
    """New cases and deaths per state and Monday-to-Sunday week, with the counties and days that report.

    A county's week comes first, with its days as bits of one number, so that distinct counties and days
    are counted without a pass over the rows for each.
    """
    week = F.date_trunc("week", F.col("date")).cast("date").alias("week_start")
    days = F.expr("bit_or(shiftleft(1, weekday(date)))")
    counties = increments.groupBy("state", "county", week).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"), days.alias("days"))
    return counties.groupBy("state", "week_start").agg(
        F.sum("new_cases").alias("new_cases"), F.coalesce(F.sum("new_deaths"), F.lit(0)).alias("new_deaths"),
        F.count(F.lit(1)).alias("counties"), F.bit_count(F.expr("bit_or(days)")).cast("bigint").alias("days"))


def county_week_summary(spark: SparkSession, root: str) -> DataFrame:
    return weeks_by_state(daily_increments(spark, root))


COUNTY_WEEK_SUMMARY_SQL = f"""
SELECT i.state, CAST(date_trunc('week', i.date) AS DATE) AS week_start, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(coalesce(sum(new_deaths), 0) AS BIGINT) AS new_deaths, count(DISTINCT county) AS counties, count(DISTINCT date) AS days
FROM ({DAILY_INCREMENTS_SQL}) i GROUP BY ALL
"""


# ---------------------------------------------------------------- mask wearing and outcomes

def published_county_table(spark: SparkSession, root: str) -> DataFrame:
    """The county table as built from the published columns, without arrival times."""
    daily, masks = read_inputs(spark, root)
    return build_county_table(daily.drop("loaded_at"), masks)


def mask_trend(table: DataFrame) -> DataFrame:
    """Per state, the line of deaths per case against the share that always wears a mask, over its counties.

    Null below three usable counties or where all have one share; the correlation also where all have
    one outcome.
    """
    used = (F.col("cases") > 0) & F.col("deaths").isNotNull() & F.col("masks_always").isNotNull()
    x, y = F.when(used, F.col("masks_always")), F.when(used, F.col("deaths") / F.col("cases"))
    told = table.withColumns({"_x": x, "_y": y}).groupBy("state").agg(
        F.count(F.lit(1)).alias("counties"), F.count("_x").alias("used"), F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"), F.corr("_x", "_y").alias("correlation"),
        (F.min("_x") < F.max("_x")).alias("_line"), (F.min("_y") < F.max("_y")).alias("_varies"))
    line = (F.col("used") >= 3) & F.col("_line")
    return told.select("state", "counties", "used", F.when(line, F.col("slope")).alias("slope"),
                       F.when(line, F.col("intercept")).alias("intercept"),
                       F.when(line & F.col("_varies"), F.col("correlation")).alias("correlation"))


def mask_outcome_trend(spark: SparkSession, root: str) -> DataFrame:
    return mask_trend(published_county_table(spark, root))


MASK_OUTCOME_TREND_SQL = f"""
WITH t AS (SELECT state, CASE WHEN u THEN masks_always END AS x, CASE WHEN u THEN deaths / cases END AS y
           FROM (SELECT *, cases > 0 AND deaths IS NOT NULL AND masks_always IS NOT NULL AS u FROM ({COUNTY_TABLE_BY_CODE_SQL}) c) d)
SELECT state, count(*) AS counties, count(x) AS used,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM t GROUP BY state
"""


# ---------------------------------------------------------------- weighted draws without repeats

def draw_groups_weighted_distinct(spark: SparkSession, root: str, n: int | None = None, seed: int | str = DEFAULT_SEED,
                                  min_rows: int = MIN_ROWS) -> DataFrame:
    """``n`` different eligible states (all by default), larger ones more likely first."""
    pool = cut_lineage(eligible_pool(county_table(spark, root), min_rows))
    return draw_weighted_distinct(pool, "state", "rows", n, seed)
