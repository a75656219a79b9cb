"""Session helpers: building a session, a shared working folder, and small
driver-side file operations through the cluster's Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "dendrite",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the library expects: adaptive execution,
    Arrow transfer, UTC time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Spark removes the checkpoint files it wrote once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming de-duplication keeps every key seen; RocksDB holds that
        # state off the heap and on local disk, checkpointed to shared storage.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # One BLAS thread per Python worker: Spark already runs a task per core.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a local session without it
    gets a fresh temporary folder, so that tests and laptops work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dendrite-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared folder and read back. Later steps
    then see the same rows, don't repeat the work behind them, and survive lost
    executors."""
    spark = frame.sparkSession
    path = fresh_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def require_absent(spark: SparkSession, path: str) -> None:
    """Refuse an output folder that already exists, before any work starts."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> bool:
    """Write a small driver-side file once, atomically: the bytes go to a
    temporary file that is renamed to ``path``. An existing ``path`` is never
    replaced; the call then returns False and removes only its own temporary
    file."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex[:8] + ".tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    if not fs.exists(hpath) and fs.rename(tmp, hpath):
        return True
    fs.delete(tmp, False)
    return False


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    size = int(fs.getFileStatus(hpath).getLen())
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, max(size, 4096), False)
        return bytes(buf.toByteArray())
    finally:
        stream.close()
