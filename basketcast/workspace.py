"""Helpers for shared scratch storage, lineage truncation and size checks on small DataFrames."""

import logging
import tempfile
import time
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RESULTS_SETTING = "spark.basketcast.results.dir"

log = logging.getLogger(__name__)


def resolve_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    Only a local session may fall back to a temporary folder. On a cluster that folder would be
    lost with its node, so the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="basketcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{resolve_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_result_folder(spark: SparkSession, job_name: str) -> str:
    """Generate and log a unique output path for a job run without `output`."""
    root = (
        spark.conf.get(RESULTS_SETTING, None) or f"{resolve_shared_root(spark)}/results"
    )
    folder = f"{root.rstrip('/')}/{job_name}/{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"
    log.warning("%s was given no output folder and writes to %s", job_name, folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    resolve_shared_root(frame.sparkSession)
    return frame.checkpoint()


def store_columnar(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but uses Parquet, which is far more compact for input-sized DataFrames.

    Unlike a checkpoint, the files are not removed by Spark's ContextCleaner.
    """
    spark = frame.sparkSession
    # Use positional column names: data-derived names may differ only in ways Parquet readers ignore.
    renamed_df = frame.toDF(*[f"c{i}" for i in range(len(frame.columns))])
    folder = new_folder(spark, "scratch")
    renamed_df.write.parquet(folder, compression="zstd")
    return spark.read.schema(renamed_df.schema).parquet(folder).toDF(*frame.columns)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising rather than truncating above `limit` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small single-partition DataFrame without starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
