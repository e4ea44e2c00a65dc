"""Reading corpus tables and cutting long plans at written tables."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import farelens
from farelens.sources.tables import table_path
from farelens.sources.workspace import fresh_folder


_shipped: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` on executors that need not have this package installed: it travels with the job."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(farelens.__file__).parent
        target = Path(tempfile.mkdtemp(prefix="farelens-")) / "farelens_package"
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder, a Parquet file or a folder of part files."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files: nothing above them runs again when an
    executor is lost, ids given to rows stay as they are, and Spark knows the
    table's real size when it picks a join.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bit_filter(hashes: DataFrame, column: str, bits: int = 1 << 22) -> np.ndarray:
    """One bit for each value of ``pmod(column, bits)`` that occurs, packed in bytes.

    The filter has ``bits / 8`` bytes however many rows there are, so it can be
    sent to every task. A value whose bit is unset does not occur in
    ``column``; a set bit has to be confirmed by a join.
    """
    slot = F.pmod(F.col(column), F.lit(bits))
    words = (
        hashes.where(F.col(column).isNotNull())
        .select(F.floor(slot / 32).cast("int").alias("word"), (slot % 32).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("mask"))
        .toArrow()
    )
    packed = np.zeros(bits // 32, dtype="<u4")
    packed[words["word"].to_numpy()] = words["mask"].to_numpy().astype("<u4")
    return packed.view(np.uint8)


def in_filter(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each 64-bit hash (signed or not) is set in ``packed``."""
    slot = hashes.astype(np.uint64) & np.uint64(len(packed) * 8 - 1)
    return (packed[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
