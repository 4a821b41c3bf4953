"""Access to the warehouse's input tables stored as Parquet in one folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from starhouse import storage

NOTICE_FEED = "notice_feed"
API_PAGES = "api_pages"
DISTRICT_CENSUS = "district_census"
NEIGHBORHOOD_CENSUS = "neighborhood_census"
LANDED_OBJECTS = "landed_objects"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Identity of the input files (path, size, modification time of every file).

    Used to reuse a star already built from exactly these inputs.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


# Layout of the derived stores; a new layout never reuses an older store.
STORE_LAYOUT = "7"


def inputs_store_path(spark: SparkSession, data_dir: str, names: list[str], purpose: str) -> str:
    """Folder under the shared folder for a store derived from these inputs."""
    ident = fingerprint(spark, data_dir, names)
    return storage.work_path(spark, "stars", f"{purpose}-l{STORE_LAYOUT}-{ident}")
