"""The shared work folder, named by ``spark.checkpoint.dir``, in which results outlive executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keepbook.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return this application's work directory in shared storage.

    Only local mode can fall back to a temporary directory, since other cluster nodes would not
    be able to access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="keepbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
        return work_root(spark)
    return files.join(checkpoint_dir, f"keepbook-{sc.applicationId}")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for the job in shared storage."""
    return output_dir or files.join(
        work_root(spark), f"{job_name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputing it on each use."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits; lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
