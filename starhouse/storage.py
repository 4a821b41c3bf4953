"""Shared storage: the cluster's checkpoint folder and small Hadoop file helpers.

Intermediate tables and warehouse versions are written below the folder the
session names in ``spark.checkpoint.dir``, so they live on storage every
executor can reach and survive the loss of any one of them.  A session that
sets no such folder may only run in local mode, where a fresh temporary
folder is taken.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ROOTS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    Sets the SparkContext checkpoint folder to it, so ``DataFrame.checkpoint``
    writes there too.
    """
    sc = spark.sparkContext
    ident = id(sc._jsc)
    if ident in _ROOTS:
        return _ROOTS[ident]
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="starhouse-")
    root = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
    _ROOTS[ident] = root
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the shared folder."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jpath(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, p = _jpath(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, p = _jpath(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jpath(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself, with everything in it."""
    fs, p = _jpath(spark, path)
    fs.delete(p, True)


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


# Compressed bytes of input files for each scan and each shuffle partition.  Rows that are sorted in
# memory take up to twenty times as much.
SCAN_BYTES, SHUFFLE_BYTES = 16 << 20, 8 << 20
SCAN_CONF, SHUFFLE_CONF = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"


def file_bytes(df: DataFrame) -> int:
    """Size of all files that ``df`` reads."""
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


@contextmanager
def small_tasks(spark: SparkSession, rows: DataFrame | None = None) -> Iterator[None]:
    """Let the jobs inside read few bytes of files in each task, so that none outgrows its memory.

    With ``rows``, shuffles also get the partitions that their files need, if that is more than the
    session's setting.
    """
    conf = spark.conf
    before = {name: conf.get(name) for name in (SCAN_CONF, SHUFFLE_CONF)}
    conf.set(SCAN_CONF, str(SCAN_BYTES))
    if rows is not None:
        conf.set(SHUFFLE_CONF, str(max(int(before[SHUFFLE_CONF]), -(-file_bytes(rows) // SHUFFLE_BYTES))))
    try:
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where a result is read several times and must not be recomputed
    differently, for example before numbering rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder and read it back from there."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def observed(obs) -> dict | None:
    """The metrics of an executed ``Observation``, or None when the plan never ran it.

    Spark may optimise an observed plan away entirely (for example when its
    input is empty), and then no metrics arrive.
    """
    try:
        return dict(obs.get)
    except Exception:
        return None
