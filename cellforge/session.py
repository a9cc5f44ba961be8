"""Session helpers: the shared working folder and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cellforge.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder for checkpoints, tables, models and exports.

    It is ``cellforge.output.dir`` when set, else the folder the cluster names
    in ``spark.checkpoint.dir``. Only a local session without either setting
    gets a fresh temporary folder, which is then also made its checkpoint dir.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or cellforge.output.dir) to a shared folder")
    root = tempfile.mkdtemp(prefix="cellforge-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the shared folder if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = work_path(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def run_id() -> str:
    """A short unique id, used to name one run's tables and folders."""
    return uuid.uuid4().hex[:12]


def local_session(cores: int = 8, app: str = "cellforge") -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.driver.memory", "8g").config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())
