"""Reading input tables and cutting lineage through written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared checkpoint folder.

    Later steps read the files, so losing an executor never recomputes the work before them.
    """
    path = f"{shared_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
