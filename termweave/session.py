"""Session settings and shared-storage helpers used by every job."""

from __future__ import annotations

import tempfile
import warnings
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for.  ANSI mode stays on: every cast that may
# fail is a try_cast.  AQE coalesces small shuffles and splits skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "termweave") -> SparkSession:
    """A local session for tests and trial runs; clusters bring their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and trial outputs
    below it, because it is the one folder every executor can reach."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            # Named in the settings but not applied to the context yet.
            spark.sparkContext.setCheckpointDir(configured)
            base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by
        # every task, so it may stand in for the cluster's checkpoint folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termweave-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(SparkContext.setCheckpointDir) before running jobs that stage data"
        )
    return base.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Above the bound the frame is returned unhinted, so the planner (and AQE at
    run time) picks a shuffle join instead of shipping an oversized table."""
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    warnings.warn(f"{what} has {n} rows, above the broadcast bound of {max_rows}; joining by shuffle", stacklevel=2)
    return df
