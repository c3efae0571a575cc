"""Spark session and lineage helpers shared by jobs."""

from __future__ import annotations

import tempfile

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime coalescing and skew joins,
# UTC so that timestamps compare the same everywhere. ANSI mode stays on, so
# the code uses try_cast / try_divide wherever a value may be bad.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "walletscope",
                extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    if master.startswith("local") and "cluster" not in master and "spark.checkpoint.dir" not in conf:
        # executors of a local master share this machine's disk; Spark's own defaults still win
        defaults = SparkConf()
        conf["spark.checkpoint.dir"] = defaults.get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="walletscope-")
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, ready for checkpoints.

    The option is read from the session and never changed there. A session that does not set it, and whose
    context has no checkpoint folder yet, is refused: only its owner knows which folder all executors share.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir())
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set. Start the session with this option naming a folder "
                           "that the driver and all executors share.")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used between the stages of iterative jobs (model sweeps, connected
    components) so that a lost executor recomputes from the checkpoint rather
    than from the raw scans.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without the cache the plan would run twice: once for the action and
    # once more to write the checkpoint files.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)
