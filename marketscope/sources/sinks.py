"""Writing layers and histories so that a stopped run never leaves a half-written table.

Every write goes to a fresh attempt folder that no reader looks at. Only after the write job has
committed does a small commit marker appear (``_commits/<attempt>``); readers follow the newest
marker. A stopped run therefore leaves the previous contents visible, a rerun publishes a
complete new attempt, and nothing is ever overwritten in place.

A table whose partitions are replaced one by one keeps a list of them in its marker, so all of them
switch together and those that stay keep their files. ``retire`` removes superseded versions.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.session import ensure_checkpoint_dir

COMMITS = "_commits"
RUN_LOG = "run_log"
#: Spark's name for the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
KEPT_VERSIONS = 3
#: Attempt folders that this process has written: the only ones it may remove.
_written: set[str] = set()


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def new_attempt_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _mark(spark: SparkSession, folder: str, name: str, content: str = "") -> None:
    """Make a commit marker appear, complete with its content."""
    fs, marker = _jvm_fs(spark, f"{folder.rstrip('/')}/{COMMITS}/{name}")
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_drafts/{name}")
    stream = fs.create(draft, False)
    stream.write(content.encode())
    stream.close()
    fs.mkdirs(marker.getParent())
    if not fs.rename(draft, marker):
        raise OSError(f"could not commit {marker}")


def _markers(spark: SparkSession, folder: str) -> list[str]:
    fs, base = _jvm_fs(spark, f"{folder.rstrip('/')}/{COMMITS}")
    if not fs.exists(base):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(base))


def publish_layer(df: DataFrame, root: str, layer: str, version: str, partition_by=None) -> str:
    """Write ``df`` as a new attempt of ``layer`` and make it the current contents.

    The marker name carries the attempt id and version; ``read_layer`` follows the newest one.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/{layer}"
    attempt = new_attempt_id()
    path = f"{folder}/v={version}/attempt={attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _written.add(path)
    _mark(spark, folder, f"{attempt}__{version}")
    return path


def _attempt_path(folder: str, marker: str) -> str:
    attempt, version = marker.split("__", 1)
    return f"{folder}/v={version}/attempt={attempt}"


def partition_paths(spark: SparkSession, root: str, layer: str, marker: str | None = None) -> dict[str, str]:
    """Where each partition of a table lies now, or did at an earlier ``marker``."""
    folder = f"{root.rstrip('/')}/{layer}"
    marks = _markers(spark, folder)
    if not marks:
        return {}
    text = spark.read.text(f"{folder}/{COMMITS}/{marker or marks[-1]}", wholetext=True).first()
    return dict(line.split("\t") for line in (text[0] if text else "").splitlines())


def publish_partitions(df: DataFrame, root: str, layer: str, version: str, column: str, replaced: Iterable) -> None:
    """Replace the partitions of ``column`` whose values are in ``replaced`` by the rows of ``df``, all at once.

    A value without rows loses its partition. All other partitions keep their files.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/{layer}"
    attempt = new_attempt_id()
    path = f"{folder}/v={version}/attempt={attempt}"
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    _written.add(path)
    fs, written = _jvm_fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(written) if status.isDirectory()]
    gone = {NO_VALUE if value is None else str(value) for value in replaced}
    now = {value: old for value, old in partition_paths(spark, root, layer).items() if value not in gone}
    now |= {unquote(name.split("=", 1)[1]): f"{path}/{name}" for name in names}
    _mark(spark, folder, f"{attempt}__{version}", "\n".join(f"{value}\t{where}" for value, where in sorted(now.items())))


def read_partitions(spark: SparkSession, root: str, layer: str) -> DataFrame | None:
    """All partitions of a table as they are now, or None when it has none."""
    paths = partition_paths(spark, root, layer)
    if not paths:
        return None
    return spark.read.option("basePath", f"{root.rstrip('/')}/{layer}").parquet(*paths.values()).drop("v", "attempt")


def retire(spark: SparkSession, root: str, layer: str, keep: int = KEPT_VERSIONS) -> list[str]:
    """Let go of all but the newest ``keep`` versions of a table; returns the paths that are left on disk.

    A superseded version can no longer be read by name. Its files are removed if this process wrote
    them and no kept version lists them; those of earlier processes are returned, for the storage's own
    clean-up. A stop half way leaves versions that the next call lets go.
    """
    folder = f"{root.rstrip('/')}/{layer}"
    marks = _markers(spark, folder)
    held = [path for marker in marks[-keep:] for path in partition_paths(spark, root, layer, marker).values()]
    left = []
    for marker in marks[:-keep]:
        path = _attempt_path(folder, marker)
        if path not in _written:
            left.append(path)
        elif not any(x.startswith(f"{path}/") for x in held):
            fs, old = _jvm_fs(spark, path)
            fs.delete(_jvm_fs(spark, f"{folder}/{COMMITS}/{marker}")[1], False)
            fs.delete(old, True)
            _written.discard(path)
    return left


@contextlib.contextmanager
def logged_run(spark: SparkSession, root: str, job: str, run_id: str) -> Iterator[dict]:
    """Log a run with its start, end, status, rows and message, also when it fails or never ends.

    The block may set ``rows`` and ``message`` of the yielded dict. The log holds ``running`` until the run has
    ended, then ``done`` or ``failed``. Every try has its own row, retried run ids too.
    """
    result: dict = {"rows": None, "message": None}
    entry, started = f"{run_id}.{new_attempt_id()}", datetime.now()

    def write(status: str, finished: datetime | None) -> None:
        row = spark.createDataFrame(
            [(job, run_id, started, finished, status, result["rows"], result["message"])],
            "job string, run string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, row_count bigint, message string")
        append_history(row, root, RUN_LOG, entry)

    write("running", None)
    try:
        yield result
    except BaseException as error:
        result["message"] = f"{type(error).__name__}: {error}"[:2000]
        with contextlib.suppress(Exception):  # the session itself may be what failed
            write("failed", datetime.now())
        raise
    write("done", datetime.now())


def _current_marker(spark: SparkSession, root: str, layer: str, before: str | None = None) -> str | None:
    """The newest marker, or the newest of another version than ``before``."""
    marks = [m for m in _markers(spark, f"{root.rstrip('/')}/{layer}") if before is None or m.split("__", 1)[1] != before]
    return marks[-1] if marks else None


def current_version(spark: SparkSession, root: str, layer: str) -> str | None:
    marker = _current_marker(spark, root, layer)
    return marker.split("__", 1)[1] if marker else None


def current_path(spark: SparkSession, root: str, layer: str, before: str | None = None) -> str | None:
    marker = _current_marker(spark, root, layer, before)
    return _attempt_path(f"{root.rstrip('/')}/{layer}", marker) if marker else None


def read_layer(spark: SparkSession, root: str, layer: str, before: str | None = None) -> DataFrame | None:
    """The current contents of ``layer``, or None when it was never published.

    With ``before``, contents published under that version are passed over.
    """
    path = current_path(spark, root, layer, before)
    return spark.read.parquet(path) if path else None


def append_history(df: DataFrame, root: str, table: str, run_id: str) -> DataFrame:
    """Add one run's rows, tagged with ``run_id``, to a history kept across runs.

    A retried run id writes a new attempt; reading keeps only the newest committed attempt of each
    run id, so a retry never doubles its rows and earlier runs stay as they were.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/{table}"
    attempt = new_attempt_id()
    if "__" in run_id or "/" in run_id:
        raise ValueError("run_id must not contain '__' or '/'")
    path = f"{folder}/run_id={run_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    _mark(spark, folder, f"{run_id}__{attempt}")
    return spark.read.schema(df.schema).parquet(path).withColumn("run_id", F.lit(run_id))


def history_paths(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """Where the newest committed attempt of each run id lies, in order of run ids."""
    folder = f"{root.rstrip('/')}/{table}"
    latest = {}
    for name in _markers(spark, folder):
        run_id, attempt = name.split("__", 1)
        latest[run_id] = max(latest.get(run_id, attempt), attempt)
    return {rid: f"{folder}/run_id={rid}/attempt={att}" for rid, att in sorted(latest.items())}


def read_history(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Every run's rows from its newest committed attempt, with ``run_id``."""
    folder = f"{root.rstrip('/')}/{table}"
    paths = list(history_paths(spark, root, table).values())
    if not paths:
        return None
    # The folders' names give run_id; the schema keeps it a string, so "007" stays as it is.
    schema = spark.read.parquet(paths[-1]).schema.add("run_id", "string").add("attempt", "string")
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).drop("attempt")


def new_export_path(spark: SparkSession, name: str) -> str:
    """A new folder for an exported file, under the session's shared checkpoint folder; it is kept."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/exports/{name}-{new_attempt_id()}"


def warehouse_root(spark: SparkSession) -> str:
    """Where published tables live unless a job is given another folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/marketscope-warehouse"


def write_extract(df: DataFrame, path: str, columns, require_rows: bool = False) -> int:
    """Header CSV in a fixed column order; optionally fail when there is nothing to write.

    Returns the number of rows written, counted by the write itself through an observation.
    """
    from pyspark.sql import Observation

    obs = Observation("extract")
    observed = df.select(*columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    rows = obs.get["rows"]
    if require_rows and rows == 0:
        raise RuntimeError(f"extract {path} has no rows")
    return rows
