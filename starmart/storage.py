"""Shared storage: where jobs keep checkpoints and the tables they write.

All output of the jobs lives below the folder that the cluster names in
``spark.checkpoint.dir``, or below the SQL warehouse where none is named. That folder is shared by every executor, so a
written table or a checkpoint survives the loss of any executor. Small file
operations (markers, listings) go through Hadoop's FileSystem API, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where that is unset, the checkpoint folder set on the SparkContext, or
    else a folder below the SQL warehouse, which executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        own = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_starmart"
        chosen = spark.sparkContext.getCheckpointDir()
        root = own if not chosen or f"{own.removeprefix('file:')}/" in chosen else chosen
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's output, stable for the same job and inputs."""
    tag = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark)}/starmart/{job}-{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if not done yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{storage_root(spark)}/checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, jpath, _ = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version(folder: str) -> str:
    """A fresh path below ``folder`` for the next version of the table kept there."""
    return f"{folder}/version-{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, version: str) -> None:
    """Make ``version`` the one that readers of its table find.

    This creates one empty file that names the version, which happens at once
    on every storage: readers see the old table or the new one, never a part.
    Earlier versions stay for the queries that still read them.
    """
    folder, name = version.rsplit("/", 1)
    number = int(max(_published_names(spark, folder), default="0").split(".")[0]) + 1
    fs, jpath, _ = _fs(spark, f"{folder}/_published/{number:09d}.{name}")
    fs.create(jpath, False).close()


def published_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the version published last in ``folder``, or None."""
    last = max(_published_names(spark, folder), default=None)
    return f"{folder}/{last.split('.')[1]}" if last else None


def _published_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath, _ = _fs(spark, f"{folder}/_published")
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A digest of the files below ``paths``: names, sizes and change times.

    Two runs over unchanged inputs get the same digest, so a job can tell
    whether an earlier output was made from the same input.
    """
    digest = hashlib.sha256(salt.encode("utf-8"))
    for path in paths:
        fs, jpath, _ = _fs(spark, path)
        if not fs.exists(jpath):
            digest.update(f"missing:{path}".encode("utf-8"))
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(
                f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}"
            )
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()


def _data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and change time of each data file below ``path``."""
    fs, jpath, _ = _fs(spark, path)
    found, files = {}, fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        if status.getPath().getName()[0] not in "_.":
            found[status.getPath().toString()] = f"{status.getLen()}|{status.getModificationTime()}"
    return found


def progress_folder(spark: SparkSession, folder: str, source: str) -> str:
    """The folder below ``folder`` for output and progress of a stream over the files of ``source``.

    It stays the same while files are only added, so the stream goes on where
    it stopped and reads just the new ones. When a known file was changed or
    removed, what it gave may be wrong, and a new folder starts the stream anew.
    """
    files = _data_files(spark, source)
    known = json.loads(read_text(spark, f"{folder}/_FILES") or "{}")
    if not known or any(files.get(file) != state for file, state in known["files"].items()):
        known = {"run": f"run-{uuid.uuid4().hex}"}
    write_text(spark, f"{folder}/_FILES", json.dumps({"run": known["run"], "files": files}))
    return f"{folder}/{known['run']}"


def stored_distinct(
    source: DataFrame,
    path: str,
    derive: Callable[[DataFrame], DataFrame],
    name: str,
    within: Sequence[str],
    others: Sequence[str] = (),
    version: str = "1",
) -> DataFrame:
    """``derive(source)``, distinct rows that are computed once per input file and kept in the shared folder.

    ``source`` is read from the Parquet files at ``path``, and ``derive`` maps
    its rows one by one; repeats are dropped here. Jobs that share this step pay for it
    once and then scan only the columns they need. When files are added, only
    these are read and deduplicated; of the stored rows, just those that agree
    with a new one in the columns ``within`` (say, its month) are compared with them. When a file
    was changed or removed, or a file in ``others`` differs, everything is computed anew.

    Each write goes to a fresh folder, which a list written afterwards makes
    visible, so a stopped or concurrent run never exposes partial rows. Callers
    change ``version`` when they change ``derive``.
    """
    from starmart.operators.relational import distinct_rows

    spark, whole = source.sparkSession, derive(source)
    tag = fingerprint(spark, list(others), salt=f"{name}-{version}|{path}|" + ",".join(whole.columns))
    base = f"{storage_root(spark)}/starmart/{name}-{tag[:24]}"
    listed = json.loads(read_text(spark, f"{base}/_CURRENT") or "{}")
    files, known, folders = _data_files(spark, path), listed.get("files", {}), listed.get("folders", [])
    if any(files.get(file) != state for file, state in known.items()) or not all(path_exists(spark, f) for f in folders):
        known, folders = {}, []

    def stored(*paths: str) -> DataFrame:
        return spark.read.schema(whole.schema).parquet(*paths).select(*whole.columns)

    def write(rows: DataFrame) -> str:
        folder = f"{base}/attempt-{uuid.uuid4().hex}"
        # Rows stay in the order of their files, so a scan for a delivered month skips the row groups of others.
        rows.write.parquet(folder)
        return folder

    added = sorted(files.keys() - known.keys())
    if added or not folders:
        if folders:
            reader = spark.read.schema(source.schema)
            reader = reader.option("basePath", path) if is_directory(spark, path) else reader
            fresh = write(distinct_rows(derive(reader.parquet(*added))))
            near = stored(*folders).where(_agrees(stored(fresh), within))
            if not near.isEmpty():
                first, fresh = fresh, write(stored(fresh).subtract(near))
                fs, jpath, _ = _fs(spark, first)
                fs.delete(jpath, True)  # written above and never listed
            folders = [*folders, fresh]
        else:
            folders = [write(distinct_rows(whole))]
        write_text(spark, f"{base}/_CURRENT", json.dumps({"files": files, "folders": folders}))
    return stored(*folders)


def _agrees(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Whether each of ``columns`` has a value that occurs there in ``rows``, null included."""
    found = rows.agg(*[F.collect_set(c).alias(c) for c in columns], *[F.count_if(F.col(c).isNull()).alias(f"{c} null") for c in columns]).first()
    agrees = F.lit(True)
    for c in columns:
        agrees &= F.col(c).isin(found[c]) | F.col(c).isNull() if found[f"{c} null"] else F.col(c).isin(found[c])
    return agrees
