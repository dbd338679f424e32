"""County jobs against DuckDB statements of the same results, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidystage.plans import county

CASES = [
    ("county_rollup", county.county_rollup, county.COUNTY_ROLLUP_SQL),
    ("survey_table", county.survey_table, county.SURVEY_TABLE_SQL),
    ("county_table", county.county_table, county.COUNTY_TABLE_SQL),
    ("nonnull_profile", county.nonnull_profile_by_state, county.NONNULL_PROFILE_SQL),
    ("eligible_states", county.eligible_states, county.ELIGIBLE_STATES_SQL),
    ("state_gate_violations", county.state_gate_violations, county.STATE_GATE_VIOLATIONS_SQL),
    ("state_totals", county.state_totals, county.STATE_TOTALS_SQL),
    ("state_mask_means", county.state_mask_means, county.STATE_MASK_MEANS_SQL),
    ("survey_match_audit", county.survey_match_audit, county.SURVEY_MATCH_AUDIT_SQL),
    ("survey_share_check", county.survey_share_check, county.SURVEY_SHARE_CHECK_SQL),
    ("fips_gaps", county.fips_gaps, county.FIPS_GAPS_SQL),
    ("counter_regressions", county.counter_regressions, county.COUNTER_REGRESSIONS_SQL),
    ("daily_repeats", county.daily_repeats, county.DAILY_REPEATS_SQL),
    ("daily_latest", county.daily_latest, county.DAILY_LATEST_SQL),
    ("late_reports", county.late_reports, county.LATE_REPORTS_SQL),
    ("draw_groups", county.draw_groups, county.draw_groups_sql()),
    ("draw_groups_weighted", county.draw_groups_weighted, county.draw_groups_weighted_sql()),
    ("draw_groups_without_replacement", county.draw_groups_without_replacement,
     county.draw_groups_without_replacement_sql()),
    ("sample_completeness", county.sample_completeness, county.sample_completeness_sql()),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def test_state_samples_matches_sql_when_gate_passes(spark, sf001):
    table = county.county_table(spark, sf001)
    samples, violations = county.deal_states(table, 30, 42)
    if violations.isEmpty():
        assert_same(county.state_samples(spark, sf001), county.state_samples_sql(), sf001)
    else:
        with pytest.raises(Exception):
            county.state_samples(spark, sf001).collect()


def test_distinct_counties_within_five_percent(spark, sf001):
    got = {r.state: r for r in county.distinct_counties_approx(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT lower(state) s, count(*) n, count(DISTINCT lower(county)) c, count(DISTINCT fips) f
        FROM county_daily WHERE lower(county) <> 'unknown' GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for s, n, c, f in exact:
        assert got[s].rows == n
        assert abs(got[s].est_counties - c) <= 0.05 * c
        assert abs(got[s].fips_counties - f) <= 0.05 * max(f, 1)


def test_worked_example(spark):
    # Made-up rows: a dropped unknown county, a downward revision, a missing first county code,
    # and an upper-case spelling of a known county.
    daily = spark.createDataFrame([
        ("2020-03-01", "Alder", "Northland", 1001, 5, 0),
        ("2020-03-01", "Unknown", "Northland", None, 4, 0),
        ("2020-03-01", "Birch City", "Northland", None, 7, None),
        ("2020-03-02", "Alder", "Northland", 1001, 9, 1),
        ("2020-03-02", "Birch City", "Northland", 1003, 11, None),
        ("2020-03-02", "Alder", "Southland", 2001, 3, 0),
        ("2020-03-03", "ALDER", "Northland", 1001, 8, 1),
    ], "date string, county string, state string, fips bigint, cases bigint, deaths bigint")
    masks = spark.createDataFrame([(1001, 0.05, 0.05, 0.1, 0.2, 0.6), (1003, 0.1, 0.1, 0.1, 0.2, 0.5)],
                                  "COUNTYFP bigint, NEVER double, RARELY double, SOMETIMES double, "
                                  "FREQUENTLY double, ALWAYS double")
    got = {(r.county, r.state): r for r in county.build_county_table(daily, masks).collect()}
    assert set(got) == {("alder", "northland"), ("alder", "southland"), ("birch city", "northland")}
    a = got[("alder", "northland")]
    assert (a.cases, a.deaths, str(a.last_record_on), a.fips, a.masks_always) == (9, 1, "2020-03-03", 1001, 0.6)
    b = got[("birch city", "northland")]
    assert b.fips is None and b.deaths is None and b.masks_never is None
    assert got[("alder", "southland")].masks_never is None


def test_bad_date_fails(spark):
    daily = spark.createDataFrame([("2020-13-01", "a", "b", 1, 1, 1)],
                                  "date string, county string, state string, fips bigint, cases bigint, deaths bigint")
    with pytest.raises(Exception):
        county.roll_up_counties(daily).collect()


def _with_setting(spark, key, value, run):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return run()
    finally:
        spark.conf.set(key, before)


def test_impossible_date_fails_without_ansi_mode(spark):
    from tidystage.functions.dates import strict_iso_date
    dates = spark.createDataFrame([("2020-02-30",)], "d string").select(strict_iso_date("d"))
    with pytest.raises(Exception, match="unparseable date"):
        _with_setting(spark, "spark.sql.ansi.enabled", "false", dates.collect)


def test_lateness_is_judged_in_utc(spark):
    # Made-up rows: one arrives in the last second allowed, one at midnight UTC.
    daily = spark.createDataFrame([("2020-03-01", "North", "2020-03-02T23:59:59Z"), ("2020-03-01", "North", "2020-03-03T00:00:00Z")],
                                  "date string, state string, at string").withColumn("loaded_at", F.col("at").cast("timestamp"))
    got = _with_setting(spark, "spark.sql.session.timeZone", "America/New_York", county.late_rows_of(daily).collect)
    assert [tuple(r) for r in got] == [("north", 2, 1, 2)]


def test_dealing_can_start_from_published_files(spark, tmp_path):
    # Made-up files with the published columns: one state of twenty counties, all surveyed.
    counts, masks, out = tmp_path / "counts.csv", tmp_path / "masks.csv", tmp_path / "out"
    counts.write_text("date,county,state,fips,cases,deaths\n" + "".join(f"2020-03-01,C{i},North,{i},{i + 1},\n" for i in range(20)))
    masks.write_text("COUNTYFP,NEVER,RARELY,SOMETIMES,FREQUENTLY,ALWAYS\n" + "".join(f"{i},0.1,0.1,0.1,0.1,0.6\n" for i in range(20)))
    sources = {"covid": str(counts), "maskuse": str(masks)}
    manifest = county.deal_state_files(spark, str(tmp_path), str(out), 2, 1, True, sources)
    assert sorted((r.sample_id, r.rows) for r in manifest.collect()) == [(0, 20), (1, 20)]
    with pytest.raises(RuntimeError, match="staging failed: maskuse"):
        county.deal_state_files(spark, str(tmp_path), str(out), 2, 1, True, sources | {"maskuse": str(tmp_path / "none.csv")})


def test_fractional_county_code_fails(spark):
    masks = spark.createDataFrame([(1001.5, 0.1, 0.1, 0.1, 0.1, 0.6)],
                                  "COUNTYFP double, NEVER double, RARELY double, SOMETIMES double, "
                                  "FREQUENTLY double, ALWAYS double")
    with pytest.raises(Exception):
        county.standardize_survey(masks).collect()


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    table = county.county_table(spark, sf001)
    a = county.draws_from_table(table, 40, 7).orderBy("draw_id").collect()
    b = county.draws_from_table(table.repartition(3), 40, 7).orderBy("draw_id").collect()
    assert a == b and len(a) == 40 and [r.draw_id for r in a] == list(range(40))


def test_empty_pool_fails(spark, sf001):
    table = county.county_table(spark, sf001)
    with pytest.raises(Exception):
        county.draws_from_table(table, 3, 1, min_rows=10 ** 9).collect()
    with pytest.raises(Exception):
        county.draws_from_table(table, 3, 1, min_rows=10 ** 9, how="distinct").collect()


def test_without_replacement_too_many_fails(spark, sf001):
    table = county.county_table(spark, sf001)
    with pytest.raises(Exception):
        county.draws_from_table(table, 10 ** 4, 1, how="distinct").collect()


def test_weighted_draws_follow_weights(spark, sf001):
    table = county.county_table(spark, sf001)
    pool = {r.state: r.rows for r in county.eligible_pool(table).collect()}
    draws = county.draws_from_table(table, 20000, 3, how="weighted")
    counts = {r.state: r["count"] for r in draws.groupBy("state").count().collect()}
    total = sum(pool.values())
    assert sum(counts.values()) == 20000 and set(counts) <= set(pool)
    for s, w in pool.items():
        expected = 20000 * w / total
        assert abs(counts.get(s, 0) - expected) <= 5 * expected ** 0.5 + 5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_increments_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(county.daily_increments(spark, root), county.DAILY_INCREMENTS_SQL, root)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_state_increments_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(county.weekly_state_increments(spark, root), county.WEEKLY_STATE_INCREMENTS_SQL, root)


def test_weeks_start_on_monday_and_add_up_to_the_states(spark, sf001):
    weekly = county.weekly_state_increments(spark, sf001)
    assert weekly.where(F.dayofweek("week_start") != 2).isEmpty()
    weeks = weekly.groupBy("state").agg(F.sum("new_cases").alias("s"))
    states = county.county_rollup(spark, sf001).groupBy("state").agg(F.sum("cases").alias("cases"))
    bad = weeks.join(states, "state", "full").where(~F.col("s").eqNullSafe(F.col("cases")))
    assert bad.isEmpty()


def test_increments_add_up_to_the_rollup(spark, sf001):
    inc = county.daily_increments(spark, sf001).groupBy("county", "state").agg(F.sum("new_cases").alias("s"))
    roll = county.county_rollup(spark, sf001).select("county", "state", "cases")
    bad = inc.join(roll, ["county", "state"]).where(F.col("s") != F.col("cases"))
    assert bad.isEmpty()


def test_survey_clusters_assign_each_county_to_its_nearest_centre(spark, sf001):
    out = county.mask_use_clusters(spark, sf001, k=4).collect()
    masks = county.read_table(spark, sf001, "mask_use")
    assert len(out) == masks.count() and {r.cluster for r in out} <= set(range(4))
    cols = ["never", "rarely", "sometimes", "frequently", "always"]
    means = {c: sum(getattr(r, c) for r in out if getattr(r, c) is not None) /
             max(1, sum(1 for r in out if getattr(r, c) is not None)) for c in cols}
    points = [[getattr(r, c) if getattr(r, c) is not None else means[c] for c in cols] for r in out]
    centres = {}
    for r, p in zip(out, points):
        centres.setdefault(r.cluster, []).append(p)
    centres = {k: [sum(x) / len(v) for x in zip(*v)] for k, v in centres.items()}
    for r, p in zip(out, points):
        dist = {k: sum((a - b) ** 2 for a, b in zip(p, c)) ** 0.5 for k, c in centres.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-6
        assert abs(dist[r.cluster] - r.distance) < 1e-6
        assert r.imputed == any(getattr(r, c) is None for c in cols)
