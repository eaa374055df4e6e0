"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewbrief.sources.tables import SCHEMAS


def landed_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` as it lands in ``folder``.

    The table is every file or folder of Parquet files named ``<name>*.parquet``, so
    landed increments (``<name>-0001.parquet``, ...) join the same stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
