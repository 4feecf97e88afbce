"""The shared checkpoint directory that jobs use to truncate lineage, so that results survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="runrate-")
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
