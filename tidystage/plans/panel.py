"""Country panels: employment rates by gender and GDP per country, aligned on date.

The catalogue job finds, per country, the quarterly not-adjusted employment-to-population
series for females and males and the matching GDP series, using catalogue tags and the
country named at the end of each title. Observations come from landed service responses
(one usable response per series). A panel is the inner join of a country's three series on
date; panels are built once, all in one plan, and drawn at random for recipients.

Catalogue and panels are small dimension-like tables; the observation table is the only one
that grows with history, and it is joined on ``(series_id, date)`` equi-keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.functions.titles import (EMPLOYMENT_EXCLUDED, EMPLOYMENT_PREFIXES, GDP_EXCLUDED, GDP_PREFIX,
                                        gdp_country, is_employment_title, is_gdp_title, split_title)
from tidystage.operators.quality import guard, problems
from tidystage.operators.reshape import pivot_cells, title_filter
from tidystage.operators.sampling import deal_groups, draw_with_replacement, pool_problems
from tidystage.session import cut_lineage, fresh_dir, spread
from tidystage.sources import payloads
from tidystage.sources.fetch import (HttpTransport, Pace, fetch_and_land, fetch_searches, latest_responses,
                                     series_requests)
from tidystage.sources.tables import read_table

# Tags of the two catalogue searches, and their ';'-joined form in landed search requests.
EMPLOYMENT_TAGS = ["employment-population ratio", "quarterly", "nsa"]
GDP_TAGS = ["gdp", "quarterly", "nsa"]
EMPLOYMENT_SEARCH = ";".join(EMPLOYMENT_TAGS)
GDP_SEARCH = ";".join(GDP_TAGS)
GENDERS = ["Females", "Males"]

DEFAULT_RECIPIENTS = 30
DEFAULT_SEED = 42


def has_tags(tags: Column | str, wanted: Sequence[str], excluded: Sequence[str] = ()) -> Column:
    """Every wanted tag present and no excluded tag, matched as whole case-sensitive strings."""
    t = F.col(tags) if isinstance(tags, str) else tags
    cond = F.lit(True)
    for w in wanted:
        cond = cond & F.coalesce(F.array_contains(t, w), F.lit(False))
    for x in excluded:
        cond = cond & ~F.coalesce(F.array_contains(t, x), F.lit(False))
    return cond


def filter_by_tags(catalog: DataFrame, wanted: Sequence[str] = tuple(EMPLOYMENT_TAGS),
                   excluded: Sequence[str] = ()) -> DataFrame:
    return catalog.where(has_tags("tags", wanted, excluded)).select("id", "title")


def employment_series(candidates: DataFrame) -> DataFrame:
    """Kept employment series ``(id, gender, country)``."""
    gender, country = split_title("title")
    kept = title_filter(candidates, "title", EMPLOYMENT_PREFIXES, EMPLOYMENT_EXCLUDED)
    return (kept.select("id", gender.alias("gender"), country.alias("country"))
            .where(F.col("country").isNotNull()))


def gdp_series(candidates: DataFrame) -> DataFrame:
    """Kept GDP series ``(gdp, country)``."""
    kept = title_filter(candidates, "title", [GDP_PREFIX], GDP_EXCLUDED, lower_first=True)
    return (kept.select(F.col("id").alias("gdp"), gdp_country("title").alias("country"))
            .where(F.col("country").isNotNull()))


def gender_conflicts(empl: DataFrame) -> DataFrame:
    """``(country, gender, ids)`` held by two or more kept employment series."""
    return (empl.groupBy("country", "gender")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2).select("country", "gender", "ids"))


def match_series(empl: DataFrame, gdp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(catalog, problems)``. The catalogue ``(country, Females, Males, gdp)`` has one row per
    GDP series of a country that has an employment series; two employment ids for one
    ``(country, gender)`` are a problem that fails any job built on it."""
    kept_gdp = gdp.join(empl.select("country").distinct(), "country", "left_semi")
    spread = pivot_cells(empl, "country", "gender", GENDERS, "id")
    out = spread.join(kept_gdp, "country").select("country", *GENDERS, "gdp")
    msg = F.concat(F.lit("several employment series for "), F.col("country"), F.lit(" / "), F.col("gender"))
    return out, problems(gender_conflicts(empl), msg)


def catalog_parts(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    empl = employment_series(filter_by_tags(catalog, EMPLOYMENT_TAGS))
    gdp = gdp_series(filter_by_tags(catalog, GDP_TAGS))
    return match_series(empl, gdp)


def catalog_from_table(catalog: DataFrame) -> DataFrame:
    """The country catalogue from the stored catalogue; fails on a duplicate gender."""
    return guard(*catalog_parts(catalog))


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_from_table(read_table(spark, root, "series_catalog"))


def series_by_tags(spark: SparkSession, root: str, wanted: Sequence[str] = tuple(EMPLOYMENT_TAGS),
                   excluded: Sequence[str] = ()) -> DataFrame:
    return filter_by_tags(read_table(spark, root, "series_catalog"), wanted, excluded)


def pivot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    catalog = read_table(spark, root, "series_catalog")
    return gender_conflicts(employment_series(filter_by_tags(catalog, EMPLOYMENT_TAGS)))


def parse_titles(catalog: DataFrame) -> DataFrame:
    """Role, gender and country of every catalogue title, ignoring the exclusion phrases."""
    gender, country = split_title("title")
    role = F.when(is_employment_title("title"), "employment").when(is_gdp_title("title"), "gdp")
    return catalog.select(
        "id", "title", role.alias("role"),
        F.when(role == "employment", gender).alias("gender"),
        F.when(role == "employment", country).when(role == "gdp", gdp_country("title")).alias("country"))


def title_countries(spark: SparkSession, root: str) -> DataFrame:
    return parse_titles(read_table(spark, root, "series_catalog"))


def rejects(catalog: DataFrame) -> DataFrame:
    """Why each candidate of the two searches is absent from the country catalogue.

    Reasons are checked in order; a candidate that passes every title rule was dropped by the
    country match with the other search.
    """
    out, bad = catalog_parts(catalog)
    used_empl = out.select(F.explode(F.array(*GENDERS)).alias("id")).where(F.col("id").isNotNull())
    used_gdp = out.select(F.col("gdp").alias("id"))
    _, country = split_title("title")
    e = filter_by_tags(catalog, EMPLOYMENT_TAGS).join(used_empl, "id", "left_anti")
    e_reason = (F.when(F.col("title").contains(EMPLOYMENT_EXCLUDED), "excluded_phrase")
                .when(~is_employment_title("title"), "wrong_prefix")
                .when(country.isNull(), "no_country")
                .otherwise("no_gdp_match"))
    g = filter_by_tags(catalog, GDP_TAGS).join(used_gdp, "id", "left_anti")
    g_reason = (F.when(~is_gdp_title("title"), "wrong_prefix")
                .when(F.lower("title").contains(GDP_EXCLUDED), "excluded_phrase")
                .when(gdp_country("title").isNull(), "no_country")
                .otherwise("no_employment_match"))
    return guard(e.select("id", F.lit("employment").alias("search"), e_reason.alias("reason"))
                 .unionByName(g.select("id", F.lit("gdp").alias("search"), g_reason.alias("reason"))), bad)


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejects(read_table(spark, root, "series_catalog"))


def tag_counts(catalog: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Series per tag in the catalogue, next to the vocabulary's own figures."""
    used = (catalog.select("id", F.explode(F.array_distinct("tags")).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("catalog_series")))
    vocab = vocabulary.select(F.col("name").alias("tag"), "series_count", F.lit(True).alias("_v"))
    return (used.join(vocab, "tag", "full_outer")
            .select("tag", F.coalesce("catalog_series", F.lit(0)).cast("bigint").alias("catalog_series"),
                    F.coalesce("_v", F.lit(False)).alias("in_vocabulary"), "series_count"))


def tag_usage(spark: SparkSession, root: str) -> DataFrame:
    responses = read_table(spark, root, "api_responses")
    return guard(tag_counts(read_table(spark, root, "series_catalog"), payloads.tag_rows(responses)),
                 payloads.response_problems(responses, payloads.TAGS))


def payload_catalog_parts(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(catalog, problems)`` from landed tag-search responses (all pages, each id once)."""
    recs = payloads.search_rows(responses)
    empl_c = recs.where(F.col("tag_names") == EMPLOYMENT_SEARCH).groupBy("id").agg(F.min("title").alias("title"))
    gdp_c = recs.where(F.col("tag_names") == GDP_SEARCH).groupBy("id").agg(F.min("title").alias("title"))
    out, bad = match_series(employment_series(empl_c), gdp_series(gdp_c))
    return out, bad.unionByName(payloads.response_problems(responses, payloads.SEARCH))


def catalog_from_payloads(responses: DataFrame) -> DataFrame:
    """The country catalogue built from landed tag-search responses, as a final output."""
    return guard(*payload_catalog_parts(responses))


def payload_series_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_from_payloads(read_table(spark, root, "api_responses"))


# ---------------------------------------------------------------- observations and panels

def complete_rows(catalog: DataFrame) -> DataFrame:
    return (catalog.where(F.col("Females").isNotNull() & F.col("Males").isNotNull())
            .select(F.col("gdp").alias("panel_id"), "country", F.col("Females").alias("_f"),
                    F.col("Males").alias("_m")))


def align(catalog: DataFrame, responses: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(panels, pool)``: aligned rows of every complete panel, and the panels that exist.

    A panel exists when all three of its series have a usable response; its rows are the dates
    present in all three series. The three joins are equi-joins on ``(series_id, date)``; merge hints keep
    observations, which pack into few bytes, from being sent whole to every task. ``stored`` is the
    observations table if it was written before, so that no response is parsed again.
    """
    rows = complete_rows(catalog)
    obs = payloads.observations(responses) if stored is None else stored
    have = payloads.chosen_observation_responses(responses).select("series_id")
    pool = (rows.join(have.withColumnRenamed("series_id", "panel_id"), "panel_id", "left_semi")
            .join(have.withColumnRenamed("series_id", "_f"), "_f", "left_semi")
            .join(have.withColumnRenamed("series_id", "_m"), "_m", "left_semi"))
    g = obs.select(F.col("series_id").alias("panel_id"), "date", F.col("value").alias("gdp"))
    f = spread(obs.select(F.col("series_id").alias("_f"), "date", F.col("value").alias("females")), "_f", "date")
    m = spread(obs.select(F.col("series_id").alias("_m"), "date", F.col("value").alias("males")), "_m", "date")
    panels = (pool.join(g.hint("merge"), "panel_id").join(f.hint("merge"), ["_f", "date"]).join(m.hint("merge"), ["_m", "date"])
              .select("panel_id", "country", "date", "gdp", "females", "males"))
    return panels, pool.select("panel_id", "country")


def read_panel_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(catalog, responses, problems)`` for the panel jobs."""
    catalog, bad = catalog_parts(read_table(spark, root, "series_catalog"))
    return catalog, read_table(spark, root, "api_responses"), bad


def aligned_panels(spark: SparkSession, root: str) -> DataFrame:
    catalog, responses, bad = read_panel_inputs(spark, root)
    return guard(align(catalog, responses)[0], bad)


def deal_panels(catalog: DataFrame, responses: DataFrame, n: int, seed: int | str) -> tuple[DataFrame, DataFrame]:
    """``(rows, problems)``: each recipient's panel rows under ``sample_id``, panels drawn
    uniformly with replacement; an empty pool is a problem."""
    panels, pool = align(catalog, responses)
    draws = draw_with_replacement(pool, "panel_id", n, seed, checked=False)
    rows = (deal_groups(panels, draws, "panel_id", n)
            .select(F.col("sample_id").cast("int"), "panel_id", "country", "date", "gdp", "females", "males"))
    return rows, pool_problems(pool, "panel_id")


def country_panels(spark: SparkSession, root: str, n: int = DEFAULT_RECIPIENTS,
                   seed: int | str = DEFAULT_SEED) -> DataFrame:
    catalog, responses, bad = read_panel_inputs(spark, root)
    rows, empty = deal_panels(catalog, responses, n, seed)
    return guard(rows, bad, empty)


def coverage(catalog: DataFrame, responses: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """How much of each catalogue row's three series survives alignment."""
    chosen = payloads.chosen_observation_responses(responses)
    counts = chosen.select("series_id", F.json_array_length(F.get_json_object("body", "$.observations"))
                           .cast("bigint").alias("_n"))
    panels, _ = align(catalog, responses, stored)
    aligned = panels.groupBy("panel_id").agg(
        F.count_distinct("date").alias("aligned"),
        F.count_distinct(F.when(F.col("gdp").isNull() | F.col("females").isNull() | F.col("males").isNull(),
                                F.col("date"))).alias("null_values"))
    c = catalog.select("gdp", "country", "Females", "Males")
    for col, name in (("gdp", "n_gdp"), ("Females", "n_females"), ("Males", "n_males")):
        c = c.join(counts.select(F.col("series_id").alias(col), F.col("_n").alias(name)), col, "left")
    complete = (F.col("Females").isNotNull() & F.col("Males").isNotNull() & F.col("n_gdp").isNotNull()
                & F.col("n_females").isNotNull() & F.col("n_males").isNotNull())
    out = c.join(aligned.withColumnRenamed("panel_id", "gdp"), "gdp", "left")
    return out.select("gdp", "country", complete.alias("complete"), "n_gdp", "n_females", "n_males",
                      F.when(complete, F.coalesce("aligned", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("aligned"),
                      F.when(complete, F.coalesce("null_values", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                      .alias("null_values"))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    catalog, responses, bad = read_panel_inputs(spark, root)
    return guard(coverage(catalog, responses), bad)


def series_observations(spark: SparkSession, root: str) -> DataFrame:
    return payloads.observations(read_table(spark, root, "api_responses"))


def series_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    return payloads.fetch_status(read_table(spark, root, "api_responses"))


def response_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return payloads.status_summary(read_table(spark, root, "api_responses"))


def search_records(spark: SparkSession, root: str) -> DataFrame:
    return payloads.search_records(read_table(spark, root, "api_responses"))


def tag_catalog(spark: SparkSession, root: str) -> DataFrame:
    return payloads.tag_catalog(read_table(spark, root, "api_responses"))


# ---------------------------------------------------------------- statements of the results in DuckDB SQL

def _has_all_sql(tags: Sequence[str]) -> str:
    return "list_has_all(tags, [" + ", ".join(f"'{t}'" for t in tags) + "])"


_EMPL_RULES_SQL = r"""
    SELECT id, parts[1] AS gender, lower(parts[2]) AS country FROM (
        SELECT id, title, regexp_split_to_array(NULLIF(regexp_extract(title, ':\s+([A-z\s]+)$', 1), ''),
                                               '\sfor\s(?:the\s)?') AS parts
        FROM {src}
        WHERE NOT contains(title, 'DISCONTINUED')
          AND (starts_with(title, 'Employment to Population Rate: All Ages: Females')
               OR starts_with(title, 'Employment to Population Rate: All Ages: Males'))
    ) x WHERE parts[2] IS NOT NULL
"""

_GDP_RULES_SQL = r"""
    SELECT gdp, country FROM (
        SELECT id AS gdp, NULLIF(regexp_extract(lower(title), 'for\s*(the)?\s*([A-z\s]+)$', 2), '') AS country
        FROM {src}
        WHERE starts_with(lower(title), 'gross domestic product') AND NOT contains(lower(title), 'euro/ecu series')
    ) x WHERE country IS NOT NULL
"""


def _catalog_sql(empl_src: str, gdp_src: str) -> str:
    return f"""
    WITH e AS ({_EMPL_RULES_SQL.format(src=empl_src)}),
    g AS ({_GDP_RULES_SQL.format(src=gdp_src)}),
    p AS (SELECT country, max(CASE WHEN gender = 'Females' THEN id END) AS "Females",
                 max(CASE WHEN gender = 'Males' THEN id END) AS "Males" FROM e GROUP BY country)
    SELECT p.country, p."Females", p."Males", g.gdp FROM p JOIN g USING (country)
    """


_EMPL_CANDIDATES_SQL = f"(SELECT id, title FROM series_catalog WHERE {_has_all_sql(EMPLOYMENT_TAGS)})"
_GDP_CANDIDATES_SQL = f"(SELECT id, title FROM series_catalog WHERE {_has_all_sql(GDP_TAGS)})"

SERIES_CATALOG_SQL = _catalog_sql(_EMPL_CANDIDATES_SQL, _GDP_CANDIDATES_SQL)

SERIES_BY_TAGS_SQL = f"SELECT id, title FROM series_catalog WHERE {_has_all_sql(EMPLOYMENT_TAGS)}"

PIVOT_CONFLICTS_SQL = f"""
SELECT country, gender, list_sort(list(id)) AS ids
FROM ({_EMPL_RULES_SQL.format(src=_EMPL_CANDIDATES_SQL)}) e GROUP BY country, gender HAVING count(*) >= 2
"""

TITLE_COUNTRIES_SQL = r"""
WITH t AS (
    SELECT id, title,
           CASE WHEN starts_with(title, 'Employment to Population Rate: All Ages: Females')
                  OR starts_with(title, 'Employment to Population Rate: All Ages: Males') THEN 'employment'
                WHEN starts_with(lower(title), 'gross domestic product') THEN 'gdp' END AS role,
           regexp_split_to_array(NULLIF(regexp_extract(title, ':\s+([A-z\s]+)$', 1), ''), '\sfor\s(?:the\s)?') AS parts
    FROM series_catalog
)
SELECT id, title, role, CASE WHEN role = 'employment' THEN parts[1] END AS gender,
       CASE WHEN role = 'employment' THEN lower(parts[2])
            WHEN role = 'gdp' THEN NULLIF(regexp_extract(lower(title), 'for\s*(the)?\s*([A-z\s]+)$', 2), '') END AS country
FROM t
"""

CATALOG_REJECTS_SQL = f"""
WITH out AS ({SERIES_CATALOG_SQL}),
ue AS (SELECT "Females" AS id FROM out WHERE "Females" IS NOT NULL UNION SELECT "Males" FROM out WHERE "Males" IS NOT NULL),
e AS (SELECT c.id, c.title,
             regexp_split_to_array(NULLIF(regexp_extract(c.title, ':\\s+([A-z\\s]+)$', 1), ''),
                                   '\\sfor\\s(?:the\\s)?') AS parts
      FROM {_EMPL_CANDIDATES_SQL} c WHERE c.id NOT IN (SELECT id FROM ue)),
g AS (SELECT c.id, c.title FROM {_GDP_CANDIDATES_SQL} c WHERE c.id NOT IN (SELECT gdp FROM out))
SELECT id, 'employment' AS search,
       CASE WHEN contains(title, 'DISCONTINUED') THEN 'excluded_phrase'
            WHEN NOT (starts_with(title, 'Employment to Population Rate: All Ages: Females')
                      OR starts_with(title, 'Employment to Population Rate: All Ages: Males')) THEN 'wrong_prefix'
            WHEN parts[2] IS NULL THEN 'no_country' ELSE 'no_gdp_match' END AS reason
FROM e
UNION ALL
SELECT id, 'gdp',
       CASE WHEN NOT starts_with(lower(title), 'gross domestic product') THEN 'wrong_prefix'
            WHEN contains(lower(title), 'euro/ecu series') THEN 'excluded_phrase'
            WHEN NULLIF(regexp_extract(lower(title), 'for\\s*(the)?\\s*([A-z\\s]+)$', 2), '') IS NULL THEN 'no_country'
            ELSE 'no_employment_match' END
FROM g
"""


def _usable_sql(key: str) -> str:
    return (f"(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.{key}') = 'ARRAY' END,"
            f" false))")


_USABLE_ANY_SQL = (f"CASE endpoint WHEN 'tags' THEN {_usable_sql('tags')} WHEN 'tags/series' THEN {_usable_sql('seriess')}"
                   f" WHEN 'series/observations' THEN {_usable_sql('observations')} ELSE false END")

SEARCH_RECORDS_SQL = """
WITH r AS (SELECT request_id, tag_names, page, CAST(json_extract(body, '$.seriess') AS JSON[]) AS a
           FROM api_responses WHERE endpoint = 'tags/series'),
e AS (SELECT request_id, tag_names, page, unnest(a) AS el, unnest(range(len(a))) AS pos FROM r)
SELECT request_id, tag_names, page, CAST(pos AS INTEGER) AS pos,
       json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.title') AS title,
       json_extract_string(el, '$.frequency_short') AS frequency_short,
       json_extract_string(el, '$.seasonal_adjustment_short') AS seasonal_adjustment_short,
       json_extract_string(el, '$.units') AS units
FROM e
"""

TAG_CATALOG_SQL = """
WITH r AS (SELECT request_id, fetched_at, CAST(json_extract(body, '$.tags') AS JSON[]) AS a
           FROM api_responses WHERE endpoint = 'tags' AND status = 200),
e AS (SELECT request_id, fetched_at, unnest(a) AS el, unnest(range(len(a))) AS pos FROM r),
t AS (SELECT json_extract_string(el, '$.name') AS name, json_extract_string(el, '$.group_id') AS group_id,
             CAST(json_extract(el, '$.popularity') AS BIGINT) AS popularity,
             CAST(json_extract(el, '$.series_count') AS BIGINT) AS series_count,
             json_extract_string(el, '$.created') AS created,
             row_number() OVER (PARTITION BY json_extract_string(el, '$.name')
                                ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS rn
      FROM e)
SELECT name, group_id, popularity, series_count, created FROM t WHERE rn = 1
"""

TAG_USAGE_SQL = f"""
WITH u AS (SELECT tag, count(*) AS catalog_series
           FROM (SELECT DISTINCT id, unnest(tags) AS tag FROM series_catalog) x GROUP BY tag),
v AS ({TAG_CATALOG_SQL})
SELECT coalesce(u.tag, v.name) AS tag, coalesce(u.catalog_series, 0) AS catalog_series,
       v.name IS NOT NULL AS in_vocabulary, v.series_count
FROM u FULL OUTER JOIN v ON u.tag = v.name
"""

_CHOSEN_SQL = f"""
    SELECT series_id, arg_max(request_id, {{'f': fetched_at, 'r': request_id}}) AS request_id
    FROM api_responses WHERE endpoint = 'series/observations' AND {_usable_sql('observations')}
    GROUP BY series_id
"""

SERIES_OBSERVATIONS_SQL = f"""
WITH c AS ({_CHOSEN_SQL}),
b AS (SELECT c.series_id, c.request_id, CAST(json_extract(a.body, '$.observations') AS JSON[]) AS obs
      FROM c JOIN api_responses a ON a.request_id = c.request_id),
e AS (SELECT series_id, request_id, unnest(obs) AS el FROM b)
SELECT series_id, CAST(json_extract_string(el, '$.date') AS DATE) AS date,
       CASE WHEN json_extract_string(el, '$.value') = '.' THEN NULL
            ELSE CAST(json_extract_string(el, '$.value') AS DOUBLE) END AS value,
       request_id
FROM e
"""

SERIES_FETCH_STATUS_SQL = f"""
WITH o AS (SELECT *, {_usable_sql('observations')} AS ok FROM api_responses WHERE endpoint = 'series/observations')
SELECT series_id, count(*) AS responses, bool_or(ok) AS usable,
       arg_max(status, {{'f': fetched_at, 'r': request_id}}) AS last_status, max(fetched_at) AS last_fetch,
       arg_max(request_id, {{'f': fetched_at, 'r': request_id}}) FILTER (WHERE ok) AS chosen_request
FROM o GROUP BY series_id
"""

RESPONSE_STATUS_SUMMARY_SQL = f"""
SELECT endpoint, status, {_USABLE_ANY_SQL} AS usable, count(*) AS responses, count(DISTINCT series_id) AS series,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM api_responses GROUP BY ALL
"""

_PAYLOAD_RECORDS_SQL = f"""
    (SELECT id, min(title) AS title FROM ({SEARCH_RECORDS_SQL}) r WHERE tag_names = '{{tags}}' GROUP BY id)
"""

PAYLOAD_SERIES_CATALOG_SQL = _catalog_sql(_PAYLOAD_RECORDS_SQL.replace("{tags}", EMPLOYMENT_SEARCH),
                                          _PAYLOAD_RECORDS_SQL.replace("{tags}", GDP_SEARCH))

_POOL_SQL = f"""
    SELECT c.gdp AS panel_id, c.country, c."Females" AS f, c."Males" AS m
    FROM ({SERIES_CATALOG_SQL}) c
    WHERE c."Females" IS NOT NULL AND c."Males" IS NOT NULL
      AND c.gdp IN (SELECT series_id FROM ({_CHOSEN_SQL}) h)
      AND c."Females" IN (SELECT series_id FROM ({_CHOSEN_SQL}) h)
      AND c."Males" IN (SELECT series_id FROM ({_CHOSEN_SQL}) h)
"""

ALIGNED_PANELS_SQL = f"""
WITH p AS ({_POOL_SQL}), o AS ({SERIES_OBSERVATIONS_SQL})
SELECT p.panel_id, p.country, g.date, g.value AS gdp, f.value AS females, m.value AS males
FROM p JOIN o g ON g.series_id = p.panel_id
       JOIN o f ON f.series_id = p.f AND f.date = g.date
       JOIN o m ON m.series_id = p.m AND m.date = g.date
"""


def country_panels_sql(n: int = DEFAULT_RECIPIENTS, seed: int | str = DEFAULT_SEED) -> str:
    return f"""
    WITH pool AS (SELECT panel_id, row_number() OVER (ORDER BY panel_id) - 1 AS no, count(*) OVER () AS m
                  FROM ({_POOL_SQL}) p),
    d AS (SELECT CAST(i AS INTEGER) AS sample_id,
                 ('0x' || substr(md5('{seed}:' || CAST(i AS VARCHAR)), 1, 15))::BIGINT AS h FROM range({n}) t(i)),
    dr AS (SELECT d.sample_id, pool.panel_id FROM d JOIN pool ON pool.no = d.h % pool.m)
    SELECT dr.sample_id, a.* FROM dr JOIN ({ALIGNED_PANELS_SQL}) a USING (panel_id)
    """


PANEL_COVERAGE_SQL = f"""
WITH c AS ({SERIES_CATALOG_SQL}),
n AS (SELECT h.series_id, CAST(json_array_length(json_extract(a.body, '$.observations')) AS BIGINT) AS n
      FROM ({_CHOSEN_SQL}) h JOIN api_responses a USING (request_id)),
al AS (SELECT panel_id, count(DISTINCT date) AS aligned,
              count(DISTINCT CASE WHEN gdp IS NULL OR females IS NULL OR males IS NULL THEN date END) AS null_values
       FROM ({ALIGNED_PANELS_SQL}) x GROUP BY panel_id),
j AS (SELECT c.gdp, c.country, c."Females", c."Males", ng.n AS n_gdp, nf.n AS n_females, nm.n AS n_males
      FROM c LEFT JOIN n ng ON ng.series_id = c.gdp LEFT JOIN n nf ON nf.series_id = c."Females"
             LEFT JOIN n nm ON nm.series_id = c."Males")
SELECT j.gdp, j.country,
       (j."Females" IS NOT NULL AND j."Males" IS NOT NULL AND n_gdp IS NOT NULL AND n_females IS NOT NULL
        AND n_males IS NOT NULL) AS complete,
       n_gdp, n_females, n_males,
       CASE WHEN j."Females" IS NOT NULL AND j."Males" IS NOT NULL AND n_gdp IS NOT NULL AND n_females IS NOT NULL
                 AND n_males IS NOT NULL THEN coalesce(al.aligned, 0) ELSE 0 END AS aligned,
       CASE WHEN j."Females" IS NOT NULL AND j."Males" IS NOT NULL AND n_gdp IS NOT NULL AND n_females IS NOT NULL
                 AND n_males IS NOT NULL THEN coalesce(al.null_values, 0) ELSE 0 END AS null_values
FROM j LEFT JOIN al ON al.panel_id = j.gdp
"""


# ---------------------------------------------------------------- files for recipients

def write_panel_files(dealt: DataFrame, out_dir: str, prefix: str = "FRED") -> DataFrame:
    """One CSV and one workbook per sample, ``<prefix>_<i>``, with columns ``date`` and the three
    series named by their ids. Each sample is one group written by one task. All files are
    written before this returns, with a stored manifest."""
    import csv
    import io

    import pyarrow as pa

    from tidystage.sinks.files import qualified, write_bytes_atomically
    from tidystage.sources.xlsx_codec import write_workbook

    base = qualified(dealt.sparkSession, out_dir)
    ids = dealt.select("sample_id", "date", "gdp", "females", "males", F.col("panel_id").alias("gdp_id"),
                       F.col("_f").alias("females_id"), F.col("_m").alias("males_id"))

    def write(t: pa.Table) -> pa.Table:
        t = t.sort_by("date")
        i = t.column("sample_id")[0].as_py()
        header = ["date", t.column("gdp_id")[0].as_py(), t.column("females_id")[0].as_py(),
                  t.column("males_id")[0].as_py()]
        rows = [[r["date"], r["gdp"], r["females"], r["males"]] for r in t.to_pylist()]
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(header)
        w.writerows([[d.isoformat(), *["" if v is None else repr(v) for v in vals]] for d, *vals in rows])
        write_bytes_atomically(f"{base}/{prefix}_{i}.csv", buf.getvalue().encode())
        write_bytes_atomically(f"{base}/{prefix}_{i}.xlsx", write_workbook(header, rows))
        return pa.table({"sample_id": pa.array([i], type=pa.int32()), "file": [f"{prefix}_{i}"],
                         "rows": pa.array([len(rows)], type=pa.int64())})

    return cut_lineage(ids.groupBy("sample_id").applyInArrow(write, "sample_id int, file string, rows bigint"))


def deal_panel_rows(catalog: DataFrame, responses: DataFrame, n: int, seed: int | str,
                    stored: DataFrame | None = None) -> DataFrame:
    """Dealt panel rows that keep the female and male series ids for file headers."""
    panels, pool = align(catalog, responses, stored)
    ids = complete_rows(catalog).select("panel_id", "_f", "_m")
    draws = draw_with_replacement(pool, "panel_id", n, seed, checked=False)
    return deal_groups(panels.join(ids, "panel_id"), draws, "panel_id", n)


def fetch_panel_inputs(spark: SparkSession, transport, landing: str, excluded: Sequence[str] = (), partitions: int = 8,
                       pace: Pace = Pace()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(catalog, responses, problems)`` for the panel jobs, from the series service alone.

    Both tag searches are read to their last page, without series that have an ``excluded`` tag; then
    each series of a catalogue row with both genders is fetched once. All answers stay under ``landing``.
    """
    found = fetch_searches(spark, [EMPLOYMENT_TAGS, GDP_TAGS], transport, landing, partitions, pace, excluded)
    catalog, bad = (cut_lineage(x) for x in payload_catalog_parts(latest_responses(found)))
    wanted = catalog.dropna(subset=GENDERS).select(F.explode(F.array("gdp", *GENDERS)).alias("series_id"))
    landed = fetch_and_land(spark, series_requests(wanted), transport, landing, partitions, pace)
    return catalog, latest_responses(landed), bad


def series_not_obtained(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Series of complete catalogue rows without a usable answer, with the last answer's status."""
    wanted = catalog.dropna(subset=GENDERS).select(F.explode(F.array("gdp", *GENDERS)).alias("series_id")).distinct()
    status = payloads.fetch_status(responses)
    return (wanted.join(status, "series_id", "left").where(~F.coalesce("usable", F.lit(False)))
            .select("series_id", "last_status"))


def write_country_panels(spark: SparkSession, root: str, out_dir: str, n: int, seed: int | str = DEFAULT_SEED,
                         key: str | None = None, base_url: str = "https://api.stlouisfed.org/fred",
                         partitions: int = 8, transport=None, pace: Pace = Pace(), excluded: Sequence[str] = ()) -> DataFrame:
    """The panel job. With a service ``key`` (or a ``transport`` of one's own) it needs no stored
    tables: it searches the service, leaving out series with an ``excluded`` tag, builds the catalogue
    from what it finds, fetches the matched series and lands all responses under ``out_dir``. Otherwise it uses the tables under ``root``.
    Writes ``FRED_<i>`` files per recipient and ``dropped.csv`` listing catalogue rows left out for
    missing observations."""
    from tidystage.operators.quality import require_empty
    from tidystage.sinks.csv import csv_sink
    if key:
        transport = HttpTransport(base_url, key)
    if transport:
        catalog, responses, bad = fetch_panel_inputs(spark, transport, f"{out_dir}/landed/api_responses", excluded,
                                                     partitions, pace)
    else:
        responses = read_table(spark, root, "api_responses")
        catalog, bad = catalog_parts(read_table(spark, root, "series_catalog"))
    _, pool = align(catalog, responses)
    require_empty(bad.unionByName(pool_problems(pool, "panel_id")), "panel job stopped before writing anything")
    stored = payloads.store_observations(responses, f"{fresh_dir(spark, 'observations')}/by_series")
    csv_sink(coverage(catalog, responses, stored).where(~F.col("complete")), f"{out_dir}/dropped", single_file=True,
             file_name="dropped.csv")
    return write_panel_files(deal_panel_rows(catalog, responses, n, seed, stored), out_dir)


# ---------------------------------------------------------------- growth of each series

def growth_of(obs: DataFrame) -> DataFrame:
    """Per series and date, the change from the previous observation in percent.

    NULL when either value is missing or the previous value is zero. The window runs over one
    series' dates.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    prev = F.lag("value").over(w)
    return obs.select("series_id", "date", "value", prev.alias("previous"),
                      F.when(prev != 0, (F.col("value") - prev) / F.abs(prev) * 100.0).alias("pct_change"))


def series_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of every series' usable observations."""
    return growth_of(payloads.observations(read_table(spark, root, "api_responses")))


def panel_growth_of(panels: DataFrame) -> DataFrame:
    """Per panel and aligned date, the percent change of each series from the panel's previous
    aligned date.

    Only dates kept by the alignment count, so a date missing from one series makes all three
    changes span the gap together. A change is NULL when either value is missing or the
    previous value is zero. The window runs over one panel's dates.
    """
    w = Window.partitionBy("panel_id").orderBy("date")

    def pct(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(prev != 0, (F.col(c) - prev) / F.abs(prev) * 100.0).alias(f"{c}_pct_change")

    return spread(panels, "panel_id").select("panel_id", "country", "date", F.lag("date").over(w).alias("previous_date"),
                                             pct("gdp"), pct("females"), pct("males"))


def panel_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each aligned panel's three series between consecutive aligned dates."""
    return panel_growth_of(aligned_panels(spark, root))


SERIES_GROWTH_SQL = f"""
SELECT series_id, date, value, lag(value) OVER w AS previous,
       CASE WHEN lag(value) OVER w <> 0 THEN (value - lag(value) OVER w) / abs(lag(value) OVER w) * 100.0 END
           AS pct_change
FROM ({SERIES_OBSERVATIONS_SQL}) o
WINDOW w AS (PARTITION BY series_id ORDER BY date)
"""

PANEL_GROWTH_SQL = f"""
SELECT panel_id, country, date, lag(date) OVER w AS previous_date,
       CASE WHEN lag(gdp) OVER w <> 0 THEN (gdp - lag(gdp) OVER w) / abs(lag(gdp) OVER w) * 100.0 END
           AS gdp_pct_change,
       CASE WHEN lag(females) OVER w <> 0 THEN (females - lag(females) OVER w) / abs(lag(females) OVER w) * 100.0 END
           AS females_pct_change,
       CASE WHEN lag(males) OVER w <> 0 THEN (males - lag(males) OVER w) / abs(lag(males) OVER w) * 100.0 END
           AS males_pct_change
FROM ({ALIGNED_PANELS_SQL}) a
WINDOW w AS (PARTITION BY panel_id ORDER BY date)
"""


# ---------------------------------------------------------------- changes from quarter to quarter

def quarter_changes(panels: DataFrame) -> DataFrame:
    """Per panel and date, GDP growth in percent and changes of both rates in percentage points.

    The previous quarter is the panel's row dated three months earlier; without it, or with a value
    missing on either side, a change is null, so none ever spans a gap. Of rows that repeat a date, the
    greatest values count.
    """
    rows = cut_lineage(panels.groupBy("panel_id", "country", "date").agg(*[F.max(c).alias(c) for c in ("gdp", "females", "males")]))
    before = rows.select("panel_id", F.col("date").alias("_before"), F.col("gdp").alias("_g"), F.col("females").alias("_f"),
                         F.col("males").alias("_m"))
    return (rows.withColumn("_before", F.add_months("date", -3)).join(before, ["panel_id", "_before"], "left")
            .select("panel_id", "country", "date",
                    F.when(F.col("_g") != 0, 100 * (F.col("gdp") / F.col("_g") - 1)).alias("gdp_growth"),
                    (F.col("females") - F.col("_f")).alias("females_change"), (F.col("males") - F.col("_m")).alias("males_change")))


def panel_growth_aligned(spark: SparkSession, root: str) -> DataFrame:
    catalog, responses, bad = read_panel_inputs(spark, root)
    return guard(quarter_changes(align(catalog, responses)[0]), bad)


PANEL_GROWTH_ALIGNED_SQL = f"""
WITH p AS (SELECT panel_id, country, date, max(gdp) AS gdp, max(females) AS females, max(males) AS males
           FROM ({ALIGNED_PANELS_SQL}) a GROUP BY ALL)
SELECT p.panel_id, p.country, p.date, CASE WHEN q.gdp <> 0 THEN 100 * (p.gdp / q.gdp - 1) END AS gdp_growth,
       p.females - q.females AS females_change, p.males - q.males AS males_change
FROM p LEFT JOIN p q ON q.panel_id = p.panel_id AND q.date = p.date - INTERVAL 3 MONTH
"""
