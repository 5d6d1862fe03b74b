"""Where jobs keep what they write: the session's warehouse for named tables and
the cluster's shared checkpoint folder for stream progress and lineage cuts.

The checkpoint folder is read from the session (``spark.checkpoint.dir``).
Only when the session names none does a job fall back to a folder inside
the session's warehouse, which is shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Sessions without a local SparkContext (a remote client) rely on the
    server's own checkpoint setting.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = None
    if sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir")
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_dir(spark) + "/_checkpoints"
        if sc is not None and not sc.master.startswith("local") and root.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = root.rstrip("/")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    return root


# Bumped whenever stored progress or stored marts change meaning (a new
# aggregation state, new rules), so old progress is never resumed by new code.
STORAGE_FORMAT = "5"


def job_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs (same inputs, same folder),
    so a restarted job finds its saved progress and a job over other inputs,
    or an older storage format, never mixes with it."""
    key = "\x00".join((STORAGE_FORMAT,) + inputs)
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{name}-{digest}"


def _matching_paths(spark: SparkSession, pattern: str) -> list:
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files)
    return [f.getPath() for f in found or []]


def _versions(spark: SparkSession, name: str) -> list[int]:
    """Complete versions of a stored table, oldest first."""
    found = _matching_paths(spark, f"{warehouse_dir(spark)}/{name}/version=*/_SUCCESS")
    return sorted(int(f.getParent().getName().partition("=")[2]) for f in found)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` in a folder for each value, replacing what was at ``path``.

    A value's rows go to few files, and those of a frequent one to several.  A table
    without rows gets one file that holds its columns, so it can be read back.
    """
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    if not _matching_paths(df.sparkSession, f"{path}/{partition_by[0]}=*"):
        df.limit(0).write.mode("overwrite").parquet(path)


def store_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the named table with ``df`` and return the stored table.

    Each run writes a new version beside the earlier ones, in the warehouse
    folder named for the table.  A reader takes the latest complete one, so a
    run that stops half-way changes nothing, and ``df`` may derive from the table
    itself.  Earlier versions are kept; remove them when nothing reads them.
    """
    spark = df.sparkSession
    path = f"{warehouse_dir(spark)}/{name}/version={max(_versions(spark, name), default=0) + 1}"
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return stored_table(spark, name)


def stored_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The latest version of a stored table, also from an earlier session, or
    None.  It is published as a temporary view under its name."""
    versions = _versions(spark, name)
    if not versions:
        return None
    stored = spark.read.parquet(f"{warehouse_dir(spark)}/{name}/version={versions[-1]}")
    stored.createOrReplaceTempView(name)
    return stored


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor
    loss) so that a table can be rewritten from data derived from itself."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_aside(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no
    step before this one.
    """
    path = f"{checkpoint_root(df.sparkSession)}/aside/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
