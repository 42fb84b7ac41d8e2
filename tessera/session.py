"""Session helpers shared by every job: sessions, work folders, bounded broadcasts.

Jobs never invent storage locations of their own on a cluster. Iterative jobs cut
their lineage with reliable checkpoints in the folder named by
``spark.checkpoint.dir``; jobs that write tables write under a folder the caller
passes in, or under a work folder inside that same shared checkpoint folder.
Only a ``local[...]`` session without a configured folder gets a private
temporary one, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Defaults tuned for the jobs in this package; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Running totals and de-duplication state grow with the data; keep them off-heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring a private one only for local sessions.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``); a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder for reliable checkpoints"
        )
    local = tempfile.mkdtemp(prefix="tessera-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for a job's written output, inside the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tessera-work", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so iterative plans stay small.

    The checkpoint lands in the shared folder, so the result survives the loss of
    the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a configuration-sized table (a watch list, a model's centres).

    The row count is checked first, so an unexpectedly large input fails loudly
    instead of flooding the driver.
    """
    n = df.count()
    if n > max_rows:
        raise ValueError(f"{what} has {n} rows; at most {max_rows} may be collected to the driver")
    return df.collect()


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``max_rows`` rows.

    Above the bound the table is returned unhinted and the planner picks a
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bucketed_table(df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
    """Write ``df`` as a table bucketed and sorted by ``key`` in the shared work folder; read it back.

    Bucketed scans report their hash partitioning, so joins between tables bucketed
    the same way on the join key run without an exchange, even under adaptive
    execution, which does not carry partitioning through checkpoints. Iterative jobs
    use this to keep a large edge table in place across rounds.
    """
    spark = df.sparkSession
    table = f"tessera_{name}_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .option("path", work_path(spark, table))
        .saveAsTable(table)
    )
    return spark.table(table)
