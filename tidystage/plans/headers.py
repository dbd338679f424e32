"""Header normalisation report: each raw column header and the name its source's rule gives it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidystage.functions.text import canopy_rule, normalized_names, payroll_rule, survey_rule
from tidystage.sources.tables import table_path

# The header rule of each source table.
TABLE_RULES = {"mask_use": survey_rule, "payroll": payroll_rule, "canopy_histogram": canopy_rule}


def normalize_names_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per column of each source table in schema order; a collision fails the job.

    Only the tables' schemas are read (from the Parquet footers), never their rows.
    """
    rows = []
    for table, rule in TABLE_RULES.items():
        raw = spark.read.parquet(table_path(root, table)).columns
        for pos, (r, n) in enumerate(zip(raw, normalized_names(raw, rule))):
            rows.append((table, pos, r, n))
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, name string")


NORMALIZE_NAMES_SQL = """
SELECT * FROM (VALUES
    ('mask_use', 0, 'COUNTYFP', 'fips'), ('mask_use', 1, 'NEVER', 'never'), ('mask_use', 2, 'RARELY', 'rarely'),
    ('mask_use', 3, 'SOMETIMES', 'sometimes'), ('mask_use', 4, 'FREQUENTLY', 'frequently'),
    ('mask_use', 5, 'ALWAYS', 'always'),
    ('payroll', 0, 'path', 'path'), ('payroll', 1, 'row_no', 'row_no'), ('payroll', 2, 'EMPLOYEE_NAME', 'name'),
    ('payroll', 3, 'EMPLOYEE_HOME_DEPARTMENT', 'home_department'),
    ('payroll', 4, 'EMPLOYEE_JOB_TITLE', 'job_title'), ('payroll', 5, 'INITIAL_HIRE_DATE', 'initial_hire_date'),
    ('payroll', 6, 'EMPLOYEE_ANNUAL_BASE_SALARY', 'annual_base_salary'), ('payroll', 7, 'EMPLOYEE_FTE', 'fte'),
    ('canopy_histogram', 0, 'path', 'path'), ('canopy_histogram', 1, 'row_no', 'row_no'),
    ('canopy_histogram', 2, 'Value', 'value'), ('canopy_histogram', 3, 'Count', 'count')
) t(table_name, position, raw_name, name)
"""
