"""Headed CSV output that reads back to the same rows and values.

Spark's CSV defaults differ from the usual spreadsheet conventions: it trims white space and
escapes quotes with a backslash. These writers quote with doubled quotes, keep white space,
write NULL as an empty field and an empty string as ``""``, so a read with ``CSV_READ`` gives
back NULLs and empty strings unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.sinks.files import list_files, make_dirs, remove_own, rename, scratch_name

CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Reading: an unquoted empty field is NULL and a quoted "" is an empty string. The reader maps
# unquoted empty fields to its NULL marker, so that marker must differ from the empty value.
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0000",
            "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "mode": "FAILFAST"}


def csv_sink(df: DataFrame, out_dir: str, single_file: bool = False, file_name: str = "data.csv") -> str:
    """Write ``df`` as headed CSV into ``out_dir`` (replacing what was there).

    By default every partition writes its own headed part file in parallel. ``single_file``
    writes one file ``out_dir/file_name`` instead; rows keep the order of ``df``, and that one
    file is written by a single task, so it is meant for tables of bounded size.
    """
    writer_df = df.coalesce(1) if single_file else df
    writer_df.write.mode("overwrite").options(**CSV_WRITE).csv(out_dir)
    if single_file:
        spark = df.sparkSession
        parts = list_files(spark, f"{out_dir}/part-*")
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {out_dir}, found {len(parts)}")
        rename(spark, parts[0], f"{out_dir}/{file_name}")
        return f"{out_dir}/{file_name}"
    return out_dir


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def csv_fanout_sink(df: DataFrame, out_dir: str, prefix: str, key: str = "sample_id",
                    order_by: tuple[str, ...] = ()) -> DataFrame:
    """One headed file ``<prefix>_<k>.csv`` per value ``k`` of ``key``, without the key column.

    Rows are hash-partitioned by key and written with ``partitionBy``, so each key's rows land
    in one file; the driver then renames those files to their exact names. Spark's commit
    protocol keeps retried tasks from leaving partial or duplicate output. Returns a manifest
    ``(key, file, rows)`` counted from the written files. A folder that already holds files of
    this prefix is refused, so that no earlier recipient's file passes for one of this run.
    """
    spark = df.sparkSession
    if list_files(spark, f"{out_dir}/{prefix}_*.csv"):
        raise FileExistsError(f"{out_dir} already holds {prefix}_ files; choose a new folder")
    staging = scratch_name(out_dir, "staging")
    df.repartition(key).sortWithinPartitions(key, *order_by).write.mode("overwrite").options(**CSV_WRITE).partitionBy(key).csv(staging)
    make_dirs(spark, out_dir)
    for part in list_files(spark, f"{staging}/{key}=*/part-*"):
        value = part.rsplit(f"{key}=", 1)[1].split("/", 1)[0]
        rename(spark, part, f"{out_dir}/{prefix}_{value}.csv")
    remove_own(spark, staging)
    written = (spark.read.options(**CSV_READ).csv(f"{out_dir}/{prefix}_*.csv")
               .select(F.input_file_name().alias("_file")))
    pattern = rf"{prefix}_(-?[0-9]+)\.csv$"
    return (written.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.regexp_extract("_file", pattern, 1).cast("int").alias(key),
                    F.regexp_extract("_file", r"([^/]+)$", 1).alias("file"), "rows"))
