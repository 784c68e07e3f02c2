"""Versioned snapshots of model tables.

A publish writes every artefact under ``artefacts/<name>/version=<V>`` with V the
UTC publish time as %Y%m%d_%H%M%S, then one manifest table under
``manifest/version=<V>``. Readers take the greatest version that has a manifest,
so a publish cut short before its manifest is never read and older versions
stay readable.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_FORMAT = "%Y%m%d_%H%M%S"
MANIFEST_SCHEMA = "artefact string, version string, rows bigint"


def new_version(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime(VERSION_FORMAT)


def artefact_path(root: str, name: str, version: str) -> str:
    return os.path.join(root, "artefacts", name, f"version={version}")


def latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of the newest complete version."""
    manifests = spark.read.schema("artefact string, rows bigint").parquet(
        os.path.join(root, "manifest", "version=*")
    ).withColumn("version", F.regexp_extract(F.input_file_name(), r"version=([0-9_]+)", 1))
    newest = manifests.agg(F.max("version").alias("version"))
    return manifests.join(F.broadcast(newest), "version").select("artefact", "version", "rows")


def read_artefact(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    return spark.read.parquet(artefact_path(root, name, version))
