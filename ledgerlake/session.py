"""Session and shared-storage helpers.

Jobs never create their own session: they run on whatever session the caller
hands them.  Jobs that must write (sinks, loaders, lineage cuts) write below
the shared folder the cluster names in ``spark.checkpoint.dir``; a fresh
sub-folder is taken for every run so nothing is ever cleared or overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry; used by build_session and documented
# for cluster deployments.  Adaptive execution re-plans at run time: it
# coalesces small shuffle partitions towards the advisory size, splits skewed
# join partitions, and turns shuffle joins into broadcasts only when the
# measured side is below the threshold.  Scan splits of 256 MB keep task
# counts manageable on large Parquet inputs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


_LOCAL_FOLDERS: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is set.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only a
    local-mode session without the setting gets a private temporary folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Connect) session: only the setting is available
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = _own_folder(sc)
    if sc is None:
        return configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _own_folder(sc) -> str:
    """The temporary folder of a local session that names no shared one.

    ``spark.checkpoint.dir`` cannot be set once a session runs, so the folder is
    kept with the context instead.
    """
    if sc is not None and id(sc) in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[id(sc)]
    folder = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    _LOCAL_FOLDERS[id(sc)] = folder
    return folder


def _strip_scheme(path: str) -> str:
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def workspace(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    base = _strip_scheme(base)
    path = os.path.join(base, "ledgerlake", job, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike local ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: dict[int, set] = {}


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in executor Python workers.

    Steps that run Python inside tasks (pandas UDFs, ``mapInPandas``, table
    functions, data sources) pickle references to this package's functions;
    workers started elsewhere than the package's folder could not import
    them.  The package is zipped once per session on the driver's own disk, and
    ``addPyFile`` hands it to the executors.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    try:
        sc = spark.sparkContext
    except Exception:
        return
    key = id(sc)
    done = _SHIPPED.setdefault(key, set())
    if package_dir in done:
        return
    name = os.path.basename(package_dir.rstrip("/"))
    target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-python-"), f"{name}.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    done.add(package_dir)
