"""Session set-up and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(
    app_name: str = "meterline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session pinned to UTC with adaptive execution on.

    All operators compute instants and labels from epoch arithmetic, so their
    values never depend on the session zone; pinning UTC only makes printed
    timestamps read the same as the report text.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a private scratch folder,
    because on a single machine local disk is the shared disk; a cluster
    without the setting is an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or None
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach"
            )
        root = _LOCAL_FALLBACK.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="meterline-")
            _LOCAL_FALLBACK[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Every run gets its own folder, so reruns never collide and nothing has to
    be deleted before a run starts.
    """
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was committed, which its ``_SUCCESS`` marker says."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
    except AnalysisException:
        return False
    return True
