"""Tables that a job writes for its own later steps, on storage all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for working tables.

    It is the one named by ``spark.checkpoint.dir``; a session that names none
    uses a folder beside its warehouse tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work").rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder in the shared folder that no job has used."""
    return f"{work_root(spark)}/runsight/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder and return it read back.

    This cuts the lineage: a lost executor costs no more than the tasks that
    read the files, and steps that use the rows several times compute them once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
