"""Series catalogue, landed payloads and country panels against DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidystage.plans import panel
from tidystage.sources import payloads

CASES = [
    ("series_catalog", panel.series_catalog, panel.SERIES_CATALOG_SQL),
    ("series_by_tags", panel.series_by_tags, panel.SERIES_BY_TAGS_SQL),
    ("pivot_conflicts", panel.pivot_conflicts, panel.PIVOT_CONFLICTS_SQL),
    ("title_countries", panel.title_countries, panel.TITLE_COUNTRIES_SQL),
    ("catalog_rejects", panel.catalog_rejects, panel.CATALOG_REJECTS_SQL),
    ("search_records", panel.search_records, panel.SEARCH_RECORDS_SQL),
    ("tag_catalog", panel.tag_catalog, panel.TAG_CATALOG_SQL),
    ("tag_usage", panel.tag_usage, panel.TAG_USAGE_SQL),
    ("series_observations", panel.series_observations, panel.SERIES_OBSERVATIONS_SQL),
    ("series_fetch_status", panel.series_fetch_status, panel.SERIES_FETCH_STATUS_SQL),
    ("response_status_summary", panel.response_status_summary, panel.RESPONSE_STATUS_SUMMARY_SQL),
    ("payload_series_catalog", panel.payload_series_catalog, panel.PAYLOAD_SERIES_CATALOG_SQL),
    ("aligned_panels", panel.aligned_panels, panel.ALIGNED_PANELS_SQL),
    ("panel_growth", panel.panel_growth, panel.PANEL_GROWTH_SQL),
    ("panel_coverage", panel.panel_coverage, panel.PANEL_COVERAGE_SQL),
    ("country_panels", panel.country_panels, panel.country_panels_sql()),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def test_payload_catalog_equals_stored_catalog(spark, sf001):
    a = sorted(map(tuple, panel.series_catalog(spark, sf001).collect()))
    b = sorted(map(tuple, panel.payload_series_catalog(spark, sf001).collect()))
    assert a == b and a


def _catalog(spark, rows):
    return spark.createDataFrame([(i, t, tags) for i, t, tags in rows], "id string, title string, tags array<string>")


def test_worked_example(spark):
    # Made-up catalogue titles covering the title rules.
    e, g = panel.EMPLOYMENT_TAGS, panel.GDP_TAGS
    rows = [
        ("EF1", "Employment to Population Rate: All Ages: Females for the Lowlands", e),
        ("EM1", "Employment to Population Rate: All Ages: Males for the Lowlands", e),
        ("EF2", "Employment to Population Rate: All Ages: Females for Arcadia", e),
        ("EM2", "Employment to Population Rate: All Ages: Males for Arcadia", e),
        ("EF3", "Employment to Population Rate: All Ages: Females for Borealia (DISCONTINUED)", e),
        ("EM4", "Employment to Population Rate: Aged 15-24: Males for Arcadia", e),
        ("G1", "Gross Domestic Product for the Lowlands", g),
        ("G2", "Gross Domestic Product for Arcadia", g),
        ("G3", "Gross Domestic Product (Euro/ECU series) for Arcadia", g),
        ("G4", "Real Gross Domestic Product for Arcadia", g),
        ("G5", "Gross Domestic Product for Cascadia", g),
        ("G6", "Gross Domestic Product for North-Arcadia", g),
    ]
    got = sorted(map(tuple, panel.catalog_from_table(_catalog(spark, rows)).collect()))
    assert got == [("arcadia", "EF2", "EM2", "G2"), ("lowlands", "EF1", "EM1", "G1")]
    reasons = {(r.id, r.search): r.reason for r in panel.rejects(_catalog(spark, rows)).collect()}
    assert reasons == {("EF3", "employment"): "excluded_phrase", ("EM4", "employment"): "wrong_prefix",
                       ("G3", "gdp"): "excluded_phrase", ("G4", "gdp"): "wrong_prefix",
                       ("G5", "gdp"): "no_employment_match", ("G6", "gdp"): "no_country"}


def test_duplicate_gender_fails(spark):
    e = panel.EMPLOYMENT_TAGS
    rows = [("A", "Employment to Population Rate: All Ages: Females for Arcadia", e),
            ("B", "Employment to Population Rate: All Ages: Females for Arcadia", e),
            ("G", "Gross Domestic Product for Arcadia", panel.GDP_TAGS)]
    with pytest.raises(Exception):
        panel.catalog_from_table(_catalog(spark, rows)).collect()


def _responses(spark, rows):
    return spark.createDataFrame(rows, "request_id string, endpoint string, series_id string, tag_names string, "
                                       "page int, fetched_at timestamp, status int, body string")


def test_alignment_keeps_missing_values_and_drops_absent_dates(spark):
    import datetime as dt
    t = dt.datetime(2021, 4, 1)

    def obs(pairs):
        import json
        return json.dumps({"observations": [{"realtime_start": "x", "realtime_end": "x", "date": d, "value": v}
                                            for d, v in pairs]})
    # Made-up landed responses for one panel; one re-fetch replaces an earlier one.
    resp = _responses(spark, [
        ("r1", "series/observations", "G1", None, 0, t, 200,
         obs([("2020-01-01", "100.5"), ("2020-04-01", "."), ("2020-07-01", "102.0")])),
        ("r2", "series/observations", "EF1", None, 0, t, 200, obs([("2020-01-01", "55.1"), ("2020-04-01", "54.0")])),
        ("r3", "series/observations", "EM1", None, 0, t, 200, obs([("2020-01-01", "1"), ("2020-04-01", "2")])),
        ("r4", "series/observations", "EM1", None, 0, t + dt.timedelta(days=1), 200,
         obs([("2020-01-01", "66.2"), ("2020-04-01", "65.0"), ("2020-07-01", "65.5")])),
        ("r5", "series/observations", "EF1", None, 0, t + dt.timedelta(days=2), 429, '{"error_code": 429}'),
    ])
    catalog = spark.createDataFrame([("lowlands", "EF1", "EM1", "G1")], "country string, Females string, Males string, gdp string")
    panels, pool = panel.align(catalog, resp)
    got = sorted((str(r.date), r.gdp, r.females, r.males) for r in panels.collect())
    assert got == [("2020-01-01", 100.5, 55.1, 66.2), ("2020-04-01", None, 54.0, 65.0)]
    q = {r.request_id: r.reason for r in payloads.quarantine(resp).collect()}
    assert q == {"r3": "superseded", "r5": "status 429"}
    growth = [tuple(r) for r in panel.panel_growth_of(panels).orderBy("date").collect()]
    assert [(str(g[2]), str(g[3])) for g in growth] == [("2020-01-01", "None"), ("2020-04-01", "2020-01-01")]
    assert growth[1][4] is None
    assert growth[1][5] == pytest.approx((54.0 - 55.1) / 55.1 * 100.0)
    assert growth[1][6] == pytest.approx((65.0 - 66.2) / 66.2 * 100.0)


def test_unusable_search_response_fails(spark):
    import datetime as dt
    resp = _responses(spark, [("s1", "tags/series", None, "gdp;quarterly;nsa", 0, dt.datetime(2021, 1, 1), 200,
                               '{"count": 0}')])
    with pytest.raises(Exception):
        payloads.search_records(resp).collect()


def test_panel_files_name_the_series(spark, sf001):
    import os
    import tempfile
    from tidystage.sources.xlsx_codec import read_first_sheet
    out = tempfile.mkdtemp(prefix="panels-")
    manifest = {r.sample_id: r.rows for r in panel.write_country_panels(spark, sf001, out, 4, seed=9).collect()}
    dealt = panel.country_panels(spark, sf001, 4, seed=9)
    want = {r.sample_id: r["count"] for r in dealt.groupBy("sample_id").count().collect()}
    assert manifest == want
    ids = {r.sample_id: r.panel_id for r in dealt.select("sample_id", "panel_id").distinct().collect()}
    for i in range(4):
        with open(os.path.join(out, f"FRED_{i}.csv")) as f:
            header = f.readline().strip().split(",")
        assert header[0] == "date" and header[1] == ids[i] and len(header) == 4
        h2, rows = read_first_sheet(open(os.path.join(out, f"FRED_{i}.xlsx"), "rb").read())
        assert h2 == header and len(rows) == want[i]
    assert os.path.exists(os.path.join(out, "dropped", "dropped.csv"))


def test_series_growth_matches_sql(spark, sf001):
    assert_same(panel.series_growth(spark, sf001), panel.SERIES_GROWTH_SQL, sf001, tol=1e-9)


def test_duplicate_gender_fails_panels_too(spark):
    import datetime as dt
    e = panel.EMPLOYMENT_TAGS
    rows = [("A", "Employment to Population Rate: All Ages: Females for Arcadia", e),
            ("B", "Employment to Population Rate: All Ages: Females for Arcadia", e),
            ("M", "Employment to Population Rate: All Ages: Males for Arcadia", e),
            ("G", "Gross Domestic Product for Arcadia", panel.GDP_TAGS)]
    catalog, bad = panel.catalog_parts(_catalog(spark, rows))
    resp = _responses(spark, [("r1", "series/observations", "G", None, 0, dt.datetime(2021, 1, 1), 200,
                               '{"observations": []}')])
    from tidystage.operators.quality import guard
    with pytest.raises(Exception):
        guard(panel.align(catalog, resp)[0], bad).collect()
    with pytest.raises(Exception):
        guard(panel.coverage(catalog, resp), bad).count()


def test_panel_job_needs_only_the_service(spark, sf001, tmp_path):
    from tidystage.sources.fetch import Pace, request_key
    from tidystage.sources.tables import read_table
    stored = read_table(spark, sf001, "api_responses").where(payloads.usable()).orderBy("fetched_at").collect()
    answers = {request_key(r.endpoint, r.series_id, r.tag_names, r.page): (200, r.body) for r in stored}

    class RefusesFirst:
        """Stands in for the service: refuses each request once, then gives its stored answer."""

        def __init__(self):
            self.seen = set()

        def __call__(self, endpoint, query, request_id):
            known = request_id in self.seen
            self.seen.add(request_id)
            return answers.get(request_id, (404, "{}")) if known else (429, "{}")

    live, nowhere = str(tmp_path / "live"), str(tmp_path / "nowhere")
    with pytest.raises(Exception):  # refusals are landed, and nothing is repeated
        panel.write_country_panels(spark, nowhere, live, 5, 9, transport=RefusesFirst(), pace=Pace(1, 0, None))
    got = panel.write_country_panels(spark, nowhere, live, 5, 9, transport=RefusesFirst(), pace=Pace(3, 0, None))
    want = panel.write_country_panels(spark, sf001, str(tmp_path / "stored"), 5, 9)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and got.count() == 5


def test_every_recipient_gets_both_files(spark, sf001, tmp_path):
    import os
    manifest = panel.write_country_panels(spark, sf001, str(tmp_path), 40)
    assert len([f for f in os.listdir(tmp_path) if f.startswith("FRED_")]) == 80  # before the manifest is read
    assert sorted(r.sample_id for r in manifest.collect()) == sorted({r.sample_id for r in manifest.collect()})
    assert manifest.count() == 40


def test_stored_observations_are_partitioned_by_series(spark, sf001, tmp_path):
    import os
    from tidystage.sources import payloads
    from tidystage.sources.tables import read_table
    stored = payloads.store_observations(read_table(spark, sf001, "api_responses"), str(tmp_path / "obs"))
    assert_same(stored, panel.SERIES_OBSERVATIONS_SQL, sf001)
    folders = [f for f in os.listdir(tmp_path / "obs") if f.startswith("series_id=")]
    assert len(folders) == stored.select("series_id").distinct().count()
    assert all(len([f for f in os.listdir(tmp_path / "obs" / d) if f.endswith(".parquet")]) == 1 for d in folders)
