"""Session-level helpers: shared work folders, scoped settings."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

def work_root(spark: SparkSession) -> str:
    """Shared folder for staging, journals and checkpoints.

    It is the session's ``spark.checkpoint.dir``, which a cluster points at
    shared storage.  Only when the session names none (a bare local session)
    is one derived from the warehouse folder and set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # The setting cannot change on a running session; the context's
        # checkpoint folder can.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stowage_work"
        with contextlib.suppress(Exception):
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A run's own database and folders under the shared work root.

    Each run gets a fresh database (with its own LOCATION) so that tables it
    creates never collide with another run's (the same ``run_id`` leads back to it), and a folder for staged data,
    journals and stream checkpoints.
    """

    def __init__(self, spark: SparkSession, label: str = "run", run_id: str | None = None):
        self.spark = spark
        self.run_id = f"{label}_{run_id or uuid.uuid4().hex[:12]}"
        self.path = f"{work_root(spark)}/stowage/{self.run_id}"
        self.database = f"stowage_{self.run_id}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.path}/db'")

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def dir(self, name: str) -> str:
        return f"{self.path}/{name}"


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set session settings for the duration of a block, then restore them."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
