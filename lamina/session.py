"""Spark session and shared-folder helpers.

Jobs that write models, metrics or stream checkpoints put them under a
*workspace*: the folder named by the Spark setting ``spark.lamina.workspace``,
or else a ``lamina`` folder inside the session's checkpoint folder
(``spark.checkpoint.dir``). On a cluster one of the two must name a shared
file system; only a local session without either gets a fresh temporary
folder, so that tests and laptops work without set-up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.lamina.workspace"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lamina") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs"
        )
    folder = tempfile.mkdtemp(prefix="lamina-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def workspace(spark: SparkSession) -> str:
    """Root folder for job outputs (models, manifests, metrics, stream state)."""
    base = spark.conf.get(WORKSPACE_CONF, None)
    if base:
        return base.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lamina"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` inside the workspace."""
    return f"{workspace(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Path of input table ``name`` stored as Parquet in ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
