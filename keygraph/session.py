"""Session helpers: a tuned local session for tests and tools, and shared work folders.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach.  That folder is the cluster's ``spark.checkpoint.dir``; only a local
session (tests, a laptop) may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every keygraph job benefits from.  Adaptive execution coalesces the
# many small shuffle partitions of per-document work and splits skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "keygraph") -> SparkSession:
    """Build (or reuse) a local session with the settings keygraph is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints, state and job output.

    Taken from ``spark.checkpoint.dir``.  When it is unset, a local session
    gets a fresh temporary folder; a cluster session must set it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="keygraph-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, keep_partitioning: bool = False):
    """``df`` computed once and stored in the shared checkpoint folder.

    Cuts the lineage, so a plan that uses ``df`` several times reads the
    stored rows instead of recomputing them, and a lost executor costs only
    its running tasks.  With ``keep_partitioning=True`` the rows keep the hash
    partitioning of their last shuffle, so later joins on the same keys reuse
    it instead of shuffling the stored rows again.  Adaptive execution is held
    off while they are stored, since its final partitioning is not known to
    the stored plan.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if not keep_partitioning:
        return df.checkpoint(eager=True)
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting, "true")
    spark.conf.set(setting, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(setting, before)


_SHIPPED_CONF = "keygraph.executorPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Needed where keygraph's own Python runs in tasks (the gzip helper, the
    file writer).  Does what ``spark-submit --py-files`` does: zips the
    package once per session and hands it to Spark, which distributes it.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="keygraph-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, archive)
