"""Read the engine's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` (file or directory) per table. Every
read uses the table's fixed schema, so column pruning and filter pushdown
reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream table ``name`` from: a folder and, for a single file, the name to pick in it.

    A file stream reads folders only. A table stored as a folder of part files
    is streamed as it is; a single file is picked from the folder around it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), None
    return data_dir, f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))

