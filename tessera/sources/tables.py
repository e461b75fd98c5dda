"""Job output as Parquet tables in versioned run folders.

A job writes every table of one run below ``<root>/run=<stamp>-<id>/`` and
then drops a ``_COMMITTED`` marker.  Readers take the newest committed run, so
a rerun replaces what readers see without deleting earlier output, and a run
that died half way is never read.  Paths are Hadoop paths, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_dir

MARKER = "_COMMITTED"


def job_root(spark: SparkSession, job: str, key: str = "") -> str:
    """``<shared folder>/tables/<job>[/<key>]``: where a job keeps its runs."""
    root = f"{shared_dir(spark)}/tables/{job}"
    return f"{root}/{key}" if key else root


def source_key(path: str) -> str:
    """A short stable folder name for an input location."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def new_run(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/run={stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def commit_run(spark: SparkSession, run_dir: str) -> None:
    fs, hpath, jvm = _fs(spark, run_dir)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, MARKER), True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (run notes, timings) through the Hadoop file system."""
    fs, hpath, _ = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None where there is none."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def input_files(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Size and modification time of every data file of a table, by path.

    ``pattern`` may name single files, folders of part files, or both.
    """
    fs, hpath, _ = _fs(spark, pattern)
    found = {}
    for top in fs.globStatus(hpath) or []:
        files = fs.listFiles(top.getPath(), True)
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                found[str(status.getPath())] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Newest committed run folder below ``root``, or None."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("run=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            runs.append(name)
    return f"{root}/{max(runs)}" if runs else None


def run_for_inputs(spark: SparkSession, root: str, inputs: dict[str, str]) -> str | None:
    """The newest committed run below ``root`` if it was made from exactly these inputs."""
    run = latest_run(spark, root)
    noted = read_text(spark, f"{run}/inputs.json") if run else None
    return run if noted and json.loads(noted) == inputs else None


def note_inputs(spark: SparkSession, run: str, inputs: dict[str, str]) -> None:
    """Record what a run is made from; see ``input_files``."""
    write_text(spark, f"{run}/inputs.json", json.dumps(inputs))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Long tables of repeated keys take a small part of the space of a checkpoint, which keeps whole rows.
    """
    path = new_run(job_root(df.sparkSession, name))
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
