"""Payroll cleaning and salary summaries."""

from __future__ import annotations

import bisect

import pytest

from tests.compare import assert_same, duck
from tidystage.plans import salaries

CASES = [
    ("salary_table", salaries.salary_table, salaries.SALARY_TABLE_SQL),
    ("department_salary_stats", salaries.department_salary_stats, salaries.DEPARTMENT_SALARY_STATS_SQL),
    ("hire_year_profile", salaries.hire_year_profile, salaries.HIRE_YEAR_PROFILE_SQL),
    ("hire_date_formats", salaries.hire_date_formats, salaries.HIRE_DATE_FORMATS_SQL),
    ("payroll_repeats", salaries.payroll_repeats, salaries.PAYROLL_REPEATS_SQL),
    ("salary_band_counts", salaries.salary_band_counts, salaries.SALARY_BAND_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trend_fit_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(salaries.salary_trend_fit(spark, root), salaries.SALARY_TREND_FIT_SQL, root, tol=1e-6)


def test_quartiles_within_rank_error(spark, sf001):
    rows = duck(sf001).execute(
        f"SELECT home_department, list(annual_base_salary) FROM ({salaries.SALARY_TABLE_SQL}) t GROUP BY 1"
    ).fetchall()
    pops = {d: sorted(v) for d, v in rows}
    got = salaries.salary_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(pops)
    for r in got:
        vals = pops[r.home_department]
        n = len(vals)
        assert r.employees == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert hi > lo, "reported value is not a salary of the group"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_worked_example(spark):
    # Made-up workbook rows with an upper-case month date and an empty department and date.
    df = spark.createDataFrame(
        [("w.xlsx", 1, "Person A", "Applied Math", "JAN 05, 2001", 81000.5),
         ("w.xlsx", 2, "Person B", None, "", 52000.0)],
        "path string, row_no int, `EMPLOYEE NAME` string, `EMPLOYEE HOME DEPARTMENT` string, "
        "`INITIAL HIRE DATE` string, `EMPLOYEE BASE SALARY` double")
    got = [tuple(r) for r in salaries.clean_payroll(df).orderBy("row_no").collect()]
    import datetime as dt
    assert got[0][2:] == ("person a", "applied math", dt.date(2001, 1, 5), 81000.5, 2001)
    assert got[1][2:] == ("person b", None, None, 52000.0, None)


def test_band_edges(spark):
    # Made-up salaries on and around band edges, a negative one and a missing one.
    table = spark.createDataFrame(
        [("a", 0.0), ("a", 9999.99), ("a", 10000.0), ("a", -0.5), ("a", None), (None, 25000.0)],
        "home_department string, annual_base_salary double")
    got = sorted((r.home_department or "", r.band_start if r.band_start is not None else -1, r.employees)
                 for r in salaries.salary_bands(table).collect())
    assert got == [("", 20000, 1), ("a", -10000, 1), ("a", -1, 1), ("a", 0, 2), ("a", 10000, 1)]


def test_colliding_headers_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`EMPLOYEE NAME` int, `NAME` int")
    with pytest.raises(ValueError):
        salaries.clean_payroll(df)


def test_unknown_date_text_fails(spark):
    df = spark.createDataFrame([("w", 1, "2001/01/05")], "path string, row_no int, INITIAL_HIRE_DATE string")
    with pytest.raises(Exception):
        salaries.clean_payroll(df).collect()
