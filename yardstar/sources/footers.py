"""Read Parquet footer metadata. This takes milliseconds and does not trigger a Spark job."""

from __future__ import annotations

import json
import math

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark stores each value in a slot of this size and pads strings to a multiple of it.
SLOT_BYTES = 8


def read_file_schema(spark: SparkSession, uri: str) -> StructType:
    """Return the file's Parquet schema converted to Spark types."""
    converter = _get_java_class(
        spark,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )
    parquet_schema = _read_footer(spark, uri).getFileMetaData().getSchema()
    return StructType.fromJson(
        json.loads(
            converter(spark._jsparkSession.sessionState().conf())
            .convert(parquet_schema)
            .json()
        )
    )


def estimate_decoded_bytes(spark: SparkSession, uri: str) -> float:
    """Return an upper bound on the values' in-memory size, or infinity if string size statistics are missing."""
    total_bytes = 0
    row_groups = _read_footer(spark, uri).getBlocks()
    for chunks in (
        row_groups.get(index).getColumns() for index in range(row_groups.size())
    ):
        for chunk in map(chunks.get, range(chunks.size())):
            fixed_bytes = SLOT_BYTES * chunk.getValueCount()
            total_bytes += fixed_bytes
            if chunk.getType().name() == "BINARY":
                size_stats = chunk.getSizeStatistics()
                string_bytes = (
                    size_stats.getUnencodedByteArrayDataBytes().orElse(None)
                    if size_stats
                    else None
                )
                total_bytes += (
                    math.inf if string_bytes is None else string_bytes + fixed_bytes
                )
    return total_bytes


def _read_footer(spark: SparkSession, uri: str):
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    return _get_java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(spark._jsc.hadoopConfiguration(), path)


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
