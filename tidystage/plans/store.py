"""All finished datasets in one versioned store that is updated as raw tables grow.

Each dataset has a folder. A version is written aside under a name of its own and counts once an empty
file in ``_versions`` names it, so readers see it whole or not at all, and earlier versions stay as they
were. One update runs at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.operators.quality import guard
from tidystage.plans import canopy, county, grants, panel, salaries
from tidystage.plans.dictionary import panels_vintage
from tidystage.session import spread
from tidystage.sinks.files import list_files, make_file, remove_own


class Dataset(NamedTuple):
    """``build`` makes the rows; ``vintage`` tells from them when their data was obtained.

    With ``weight``, a column that isn't part of the data, a row stands for that many equal ones.
    """

    build: Callable[[], DataFrame]
    vintage: Callable[[DataFrame], Column] = lambda rows: F.lit(None).cast("timestamp")
    weight: str | None = None


def finished_datasets(tables: Mapping[str, DataFrame]) -> dict[str, Dataset]:
    """The jobs of all datasets over the raw ``tables``, by name. Nothing is read before a job is built."""
    daily, responses = tables["county_daily"], tables["api_responses"]

    def panels() -> DataFrame:
        catalog, bad = panel.catalog_parts(tables["series_catalog"])
        return guard(panel.align(catalog, responses)[0], bad)

    return {
        "county": Dataset(lambda: county.build_county_table(daily.drop("loaded_at"), tables["mask_use"]),
                          lambda rows: daily.agg(F.max("loaded_at")).scalar()),
        "panels": Dataset(panels, lambda rows: panels_vintage(rows, panel.catalog_parts(tables["series_catalog"])[0], responses)),
        "canopy": Dataset(lambda: canopy.guarded_histogram(canopy.standardize_histogram(tables["canopy_histogram"]), tables["county_area"])
                          .select("value", "county", "count"), weight="count"),
        "salaries": Dataset(lambda: salaries.clean_payroll(tables["payroll"])),
        "land_grants": Dataset(lambda: grants.typed_grants(tables["land_grants"]).drop("unknown", "not_applicable")),
    }


def difference(new: DataFrame, old: DataFrame | None, weight: str | None = None) -> DataFrame:
    """One row: ``rows`` of ``new``, and how many it ``added`` to and ``removed`` from ``old``, repeats counted.

    Equal rows of both sides are added up with opposite signs; nulls are equal. Few rows repeat within a
    version, so adding up before the shuffle would only fill the readers' memory.
    """
    columns = [c for c in new.columns if c != weight]
    n = (F.lit(1) if weight is None else F.col(weight)).cast("bigint")
    both = new.select(*columns, n.alias("_new"), n.alias("_more"))
    if old is not None:
        both = both.unionByName(old.select(*columns, F.lit(0).cast("bigint").alias("_new"), (-n).alias("_more")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return spread(both, *columns).groupBy(*columns).agg(F.sum("_new").alias("_new"), F.sum("_more").alias("_more")).agg(
        total("_new").alias("rows"), total(F.greatest("_more", F.lit(0))).alias("added"),
        total(F.greatest(-F.col("_more"), F.lit(0))).alias("removed"))


class DatasetStore:
    REPORT = "dataset string, version int, rows bigint, added bigint, removed bigint, vintage timestamp"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def versions(self, name: str) -> dict[int, str]:
        """The folder of each version of a dataset, by number from 1."""
        marks = (m.rsplit("/", 1)[-1].split("-") for m in list_files(self.spark, f"{self.folder}/{name}/_versions/*"))
        return {int(n): f"{self.folder}/{name}/{stored}" for n, stored in marks}

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A version of a dataset, the latest if none is named."""
        versions = self.versions(name)
        return self.spark.read.parquet(f"{versions[version or max(versions)]}/rows")

    def add(self, name: str, dataset: Dataset) -> int | None:
        """Build a dataset and keep it as a new version if its rows differ from the latest; its number, or None."""
        versions = self.versions(name)
        number, stored = len(versions) + 1, uuid.uuid4().hex
        folder = f"{self.folder}/{name}/{stored}"
        try:
            dataset.build().write.parquet(f"{folder}/rows")
            rows = self.spark.read.parquet(f"{folder}/rows")
            found = difference(rows, self.read(name) if versions else None, dataset.weight)
            found.select(F.lit(name).alias("dataset"), F.lit(number).alias("version"), "*",
                         dataset.vintage(rows).alias("vintage")).write.parquet(f"{folder}/about")
            about = self.spark.read.parquet(f"{folder}/about").first()
            kept = not versions or about.added + about.removed > 0
        except BaseException:
            remove_own(self.spark, folder)
            raise
        if not kept:
            remove_own(self.spark, folder)
            return None
        make_file(self.spark, f"{self.folder}/{name}/_versions/{number}-{stored}")
        return number

    def update(self, datasets: Mapping[str, Dataset]) -> dict[str, str]:
        """Add what is new of every dataset. Returns the message of each job that failed; the others go on."""
        failed = {}
        for name, dataset in datasets.items():
            try:
                self.add(name, dataset)
            except Exception as error:
                failed[name] = str(error)
                logging.getLogger(__name__).warning("dataset %s got no version: %s", name, error)
        return failed

    def report(self, names: Mapping[str, Dataset] | list[str]) -> DataFrame:
        """One row per version of the named datasets: its rows, what it changed, and its vintage."""
        folders = [f"{folder}/about" for name in names for folder in self.versions(name).values()]
        if not folders:
            return self.spark.createDataFrame([], self.REPORT)
        return self.spark.read.schema(self.REPORT).parquet(*folders)
