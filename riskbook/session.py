"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "riskbook") -> SparkSession:
    """A local session with adaptive execution, UTC time and the web UI off."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            # Checkpoint files of frames that are no longer referenced are removed.
            .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
            .getOrCreate())


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, which is then set as the
    session's checkpoint folder too.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            conf_dir = None
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder on the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskbook-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    work_dir(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the path exists on the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of the Hadoop file system that holds it; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def input_fingerprint(df: DataFrame, *tags: str) -> str:
    """Name for what is derived from a table's files: their paths, lengths and times, and the given tags."""
    sc = df.sparkSession.sparkContext
    marks = list(tags)
    for uri in sorted(df.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(uri))
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        marks.append(f"{uri} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(marks).encode()).hexdigest()[:16]


def fresh_dir(spark: SparkSession, *names: str) -> str:
    """A folder of its own for one result's details, so that later runs leave them alone."""
    return join_path(work_dir(spark), *names, uuid.uuid4().hex)


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)

