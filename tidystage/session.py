"""Spark session defaults and the shared working folder used for lineage cuts and side outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Whole numbers, of eight bytes each, that a packed partition holds.
PARTITION_LONGS = 1 << 20

_local_base: dict[str, str] = {}


def build_session(app_name: str = "tidystage", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, ANSI casts and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_base(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    In local mode with the setting absent, a fresh folder is made once per application; on a
    cluster the setting is required. The folder is also made the checkpoint directory if none is
    set yet.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or _local_base.get(sc.applicationId)
    if not base:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tidystage-")
        _local_base[sc.applicationId] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the shared folder for one run of a job."""
    return f"{shared_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where a job must fix its own fan-out."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df, *keys: str):
    """``df`` over all shuffle partitions by ``keys``, whatever its size in bytes.

    Adaptive execution merges small partitions by their packed size. Texts and time series may pack so
    tightly that one task would then unpack and sort nearly all of them.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and continue from the stored copy.

    Used where a small intermediate table (one row per county or state) feeds several parts of
    one plan, so that it is computed once instead of once per use.
    """
    shared_base(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` written to the shared folder as Parquet, which takes less room than a checkpoint, and read back."""
    folder = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def packed(df, longs=2):
    """``df``, stored as by :func:`stored`, in no more partitions than its size calls for.

    ``longs`` tells, as a number or a column, how many whole numbers a row holds. Every task before a
    shuffle leaves files, and takes time, however few rows it has. Tables that fit one partition are
    joined and grouped without a shuffle, as the size of stored files tells Spark that they are small.
    """
    df = stored(df)
    total = df.agg(F.sum(F.lit(longs) if isinstance(longs, int) else longs)).first()[0] or 0
    return df.coalesce(total // PARTITION_LONGS + 1)
