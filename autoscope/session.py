"""Session helpers: shared work folders, written intermediate tables, and the local session."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_open_scopes: list[list[str]] = []


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    A local session that has neither gets a fresh temporary folder. On a
    cluster that would put each executor's files on its own disk, so there an
    unset folder is an error.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not current:
        master = context.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors of {master} share")
        current = tempfile.mkdtemp(prefix="autoscope-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, run-unique output folder for ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/autoscope-jobs/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Removes on exit the tables that ``materialize`` wrote inside the block.

    Results are read lazily, so write or collect them before the block ends.
    """
    made: list[str] = []
    _open_scopes.append(made)
    try:
        yield
    finally:
        _open_scopes.pop()
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def local_session(cores: int = 8, partitions: int = 8, app: str = "autoscope") -> SparkSession:
    """A local session configured as the tests and benchmarks use it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and computes ``df`` exactly once. Inside an
    ``intermediates`` block the table is removed when the block ends.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    if _open_scopes:
        _open_scopes[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
