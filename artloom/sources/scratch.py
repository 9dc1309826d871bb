"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from artloom.sources.paths import resolve_hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A session without that setting gets a new folder in its warehouse, which lasts until the program ends. On a
    cluster that warehouse must not be the default one, which every machine would take for a folder of its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(
            configured_dir or f"{_get_shared_warehouse(spark)}/artloom-scratch"
        )
        if not configured_dir:
            filesystem, temp_dir = resolve_hadoop_path(spark, sc.getCheckpointDir())
            filesystem.deleteOnExit(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def _get_shared_warehouse(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    is_default = warehouse.startswith("file:") and warehouse.rstrip("/").endswith(
        "/spark-warehouse"
    )
    if is_default and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "On a cluster, set spark.checkpoint.dir to a folder that all executors share."
        )
    return warehouse
