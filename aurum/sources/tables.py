"""Reading and appending the pipeline's Parquet tables.

A table is a folder (or ``<name>.parquet`` file/folder) under a root path.
Reads always apply the declared schema, so columns bind by name and a table
that does not exist yet reads as empty with its declared columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aurum import schemas
from aurum.session import new_run_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``root/name.parquet`` with the declared schema; absent means empty."""
    schema = schemas.TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty(spark, name)
        raise


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read again, so that all its readers share one computation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
