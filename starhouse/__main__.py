"""Command line: run the warehouse loads and the snapshot stream.

    python -m starhouse full-load --feed F --districts D --neighborhoods N --store S
    python -m starhouse incremental-load --feed F --districts D --neighborhoods N --store S
    python -m starhouse stream --landing L --districts D --neighborhoods N --store S [--interval "1 hour"]

Inputs are Parquet paths; census files may also be CSV (``.csv``).  The store is the versioned star folder.  Run it
with ``spark-submit`` on a cluster; ``spark.checkpoint.dir`` must name
storage every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse.model import DISTRICT_RAW_SCHEMA, NEIGHBORHOOD_RAW_SCHEMA
from starhouse.plans.loads import WITHOUT_ID, census_sources, full_load, incremental_load
from starhouse.plans.store import StarStore
from starhouse.sources.census import read_census_csv
from starhouse.streaming.snapshots import StarHandler, run_snapshot_stream


def census_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_census_csv(spark, path, schema) if path.rstrip("/").endswith(".csv") else spark.read.parquet(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starhouse")
    parser.add_argument("command", choices=["full-load", "incremental-load", "stream"])
    parser.add_argument("--feed", help="landed notice rows (Parquet)")
    parser.add_argument("--landing", help="landing store with snapshot manifests")
    parser.add_argument("--districts", required=True, help="district census (Parquet or CSV)")
    parser.add_argument("--neighborhoods", required=True, help="neighborhood census (Parquet or CSV)")
    parser.add_argument("--store", required=True, help="versioned star folder")
    parser.add_argument("--interval", help="keep streaming, polling at this interval")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starhouse {args.command}").getOrCreate()
    census = census_sources(
        census_file(spark, args.districts, DISTRICT_RAW_SCHEMA), census_file(spark, args.neighborhoods, NEIGHBORHOOD_RAW_SCHEMA)
    )
    store = StarStore(spark, args.store)
    if args.command == "stream":
        if not args.landing:
            parser.error("stream needs --landing")
        handler = StarHandler(store, census, reason_trend=True)
        run_snapshot_stream(spark, args.landing, f"{args.store}/_stream_checkpoint", handler, args.interval)
        print(store.latest())
        return
    if not args.feed:
        parser.error(f"{args.command} needs --feed")
    feed = spark.read.parquet(args.feed)
    version = (full_load if args.command == "full-load" else incremental_load)(store, feed, census)
    if version is None:
        print("empty batch: nothing changed")
        return
    print(version)
    if aside := store.manifest(version)["info"][WITHOUT_ID]:
        print(f"{aside} rows without a notice id were set aside in {store.manifest(version)['aside'][WITHOUT_ID]}")


if __name__ == "__main__":
    main()
