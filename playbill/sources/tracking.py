"""What the files of the source tables looked like when a load read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playbill.session import ensure_checkpoint_dir
from playbill.sources.io import source_path

FILES_SCHEMA = "SourceTable string, Path string, Bytes long, Modified timestamp"


def source_files(spark: SparkSession, location: str, tables: list[str]) -> DataFrame:
    """(SourceTable, Path, Bytes, Modified) of every file of ``tables`` as it is now; no file is opened.

    The list is pinned, so take it before reading the tables: a file that arrives
    in between then counts as a change for the next load.
    """
    ensure_checkpoint_dir(spark)
    listed = spark.createDataFrame([], FILES_SCHEMA)
    for table in tables:
        files = spark.read.format("binaryFile").load(source_path(location, table)).select("_metadata.*")
        listed = listed.unionByName(
            files.select(
                F.lit(table).alias("SourceTable"),
                F.col("file_path").alias("Path"),
                F.col("file_size").alias("Bytes"),
                F.col("file_modification_time").alias("Modified"),
            )
        )
    return listed.checkpoint()


def changed_tables(before: DataFrame, now: DataFrame) -> list[str]:
    """Names of the tables with a file that was added, removed or replaced between two lists."""
    change = before.exceptAll(now).unionByName(now.exceptAll(before))
    return sorted(r["SourceTable"] for r in change.select("SourceTable").distinct().collect())
