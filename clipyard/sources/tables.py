"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipyard.config import table_path
from clipyard.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema, so a drifting file fails
    loudly instead of changing the plan; the scan still prunes columns and
    pushes filters down to Parquet.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def concat_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate landed batches by column name, keeping duplicates; absent columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
