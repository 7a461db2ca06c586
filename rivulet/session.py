"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every landed time is UTC, and text without a zone is read as UTC, so the
    jobs run with a UTC session regardless of the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written targets.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh private folder, which is then recorded in the
    session so that later calls reuse it.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        conf_dir = tempfile.mkdtemp(prefix="rivulet-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def new_target(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "targets", job, uuid.uuid4().hex)


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Python-side readers and Arrow functions are pickled with their code, so
    workers need no installed copy of the package. A cluster that installs the
    package on every executor does not need this.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["rivulet"])
