"""The panel job from the series service alone, with a made-up service that answers from a few lines."""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.parse

from tidystage.plans import panel
from tidystage.sources.fetch import Pace

TITLES = {"GA": ("Gross Domestic Product for Arcadia", panel.GDP_TAGS),
          "FA": ("Employment to Population Rate: All Ages: Females for Arcadia", panel.EMPLOYMENT_TAGS),
          "MA": ("Employment to Population Rate: All Ages: Males for Arcadia", panel.EMPLOYMENT_TAGS),
          "GB": ("Gross Domestic Product for Borduria", [*panel.GDP_TAGS, "old"]),
          "FB": ("Employment to Population Rate: All Ages: Females for Borduria", panel.EMPLOYMENT_TAGS),
          "MB": ("Employment to Population Rate: All Ages: Males for Borduria", panel.EMPLOYMENT_TAGS),
          "GC": ("Gross Domestic Product for Costaguana", panel.GDP_TAGS),
          "FC": ("Employment to Population Rate: All Ages: Females for Costaguana", panel.EMPLOYMENT_TAGS)}


class Service:
    """Writes down what it is asked; a series' first two answers are unusable, one of them with status 200."""

    def __init__(self, log: str, broken: tuple[str, ...] = ()):
        self.log, self.broken, self.asked = log, broken, {}

    def __call__(self, endpoint, query, request_id):
        asked = dict(urllib.parse.parse_qsl(query))
        with open(os.path.join(self.log, f"{os.getpid()}.txt"), "a") as f:
            f.write(json.dumps(asked) + "\n")
        if "series_id" in asked:
            series = asked["series_id"]
            n = self.asked[series] = self.asked.get(series, 0) + 1
            if n < 3 or series in self.broken:
                return (429, "slow down") if n == 1 else (200, '{"error_message": "busy"}')
            return 200, json.dumps({"observations": [{"date": "2020-01-01", "value": str(n)}, {"date": "2020-04-01", "value": "."}]})
        without = set(asked.get("exclude_tag_names", "").split(";"))
        found = [{"id": i, "title": t} for i, (t, tags) in TITLES.items()
                 if set(asked["tag_names"].split(";")) <= set(tags) and not without & set(tags)]
        return 200, json.dumps({"count": len(found), "seriess": found})


def asked(log) -> list[dict]:
    return [json.loads(line) for name in os.listdir(log) for line in open(os.path.join(log, name))]


def test_panels_from_the_service(spark, tmp_path):
    log, landing = tmp_path / "log", str(tmp_path / "landed")
    log.mkdir()
    catalog, responses, bad = panel.fetch_panel_inputs(spark, Service(str(log)), landing, ["old"], 2, Pace(5, 0, None))
    assert bad.isEmpty()
    rows = {tuple(r) for r in panel.align(catalog, responses)[0].collect()}
    assert rows == {("GA", "arcadia", dt.date(2020, 1, 1), 3.0, 3.0, 3.0), ("GA", "arcadia", dt.date(2020, 4, 1), None, None, None)}
    requests = asked(log)
    assert [q["exclude_tag_names"] for q in requests if "tag_names" in q] == ["old", "old"]
    # Each series of the only complete row is asked for until its first usable answer, no other series at all.
    assert sorted(q["series_id"] for q in requests if "series_id" in q) == ["FA"] * 3 + ["GA"] * 3 + ["MA"] * 3

    again = panel.fetch_panel_inputs(spark, Service(str(log)), landing, ["old"], 2, Pace(5, 0, None))
    assert len(asked(log)) == len(requests) and panel.align(again[0], again[1])[0].count() == 2


def test_series_that_stay_unusable_are_reported(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    catalog, responses, _ = panel.fetch_panel_inputs(spark, Service(str(log), ("MB",)), str(tmp_path / "landed"), (), 2, Pace(4, 0, None))
    assert {r.panel_id for r in panel.align(catalog, responses)[0].collect()} == {"GA"}
    assert [tuple(r) for r in panel.series_not_obtained(catalog, responses).collect()] == [("MB", 200)]
    assert sum(q.get("series_id") == "MB" for q in asked(log)) == 4
