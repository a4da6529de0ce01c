"""Versioned Parquet layers on shared storage.

Plain Parquet has no in-place upsert, and Spark refuses to overwrite a table
it is reading.  Each layer (staging, core, quarantine, quality) is therefore
a folder of numbered versions; a run reads the latest committed version and
writes the next one.  Layers that only grow hold new rows in each version and
are read as a whole.  Every write attempt goes to a fresh folder named
``v=<version>.<attempt>``, and a version counts as committed once Spark's job
commit has written its ``_SUCCESS`` marker.  A run that dies half-way leaves
the previous version in force and its unfinished folder untouched (nothing
is ever overwritten or deleted), and a rerun simply writes another attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("staging", "core", "thresholds", "quarantine", "quality", "runs")


class Warehouse:
    """The layer folders under one root on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def create_layers(self, layers=LAYERS) -> None:
        """Create the layer folders if absent; safe to repeat."""
        for layer in layers:
            self._fs.mkdirs(self._Path(self.layer_path(layer)))

    def _committed(self, layer: str) -> dict[int, str]:
        """Committed version number -> folder; the first committed attempt by name wins."""
        path = self._Path(self.layer_path(layer))
        if not self._fs.exists(path):
            return {}
        found: dict[int, str] = {}
        names = sorted(st.getPath().getName() for st in self._fs.listStatus(path))
        for name in names:
            if not name.startswith("v="):
                continue
            try:
                version = int(name[2:].split(".", 1)[0])
            except ValueError:
                continue
            folder = f"{self.layer_path(layer)}/{name}"
            if version not in found and self._fs.exists(self._Path(folder, "_SUCCESS")):
                found[version] = folder
        return found

    def versions(self, layer: str) -> list[int]:
        """Committed version numbers of a layer, ascending."""
        return sorted(self._committed(layer))

    def version_path(self, layer: str, version: int) -> str:
        """The folder of a committed version."""
        return self._committed(layer)[version]

    def latest_path(self, layer: str, before: int | None = None) -> str | None:
        vs = [v for v in self.versions(layer) if before is None or v < before]
        return self.version_path(layer, vs[-1]) if vs else None

    def read(self, layer: str, schema=None, before: int | None = None) -> DataFrame | None:
        """The latest committed version (below ``before``, when given), or None when there is none."""
        path = self.latest_path(layer, before)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_all(self, layer: str, schema, before: int | None = None, after: int = -1) -> DataFrame:
        """Every committed version together (above ``after`` and below ``before``), for layers whose versions hold new rows only."""
        paths = [path for version, path in sorted(self._committed(layer).items())
                 if version > after and (before is None or version < before)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Below one base path, Spark accepts versions that are partitioned themselves; it adds their folder as column v.
        return self.spark.read.schema(schema).option("basePath", self.layer_path(layer)).parquet(*paths).drop("v")

    def commit(self, layer: str, df: DataFrame, partition_by: list[str] | None = None,
               version: int | None = None, file_rows: int = 0) -> str:
        """Write ``df`` as the next version (or as ``version``, when it is not committed yet).

        ``file_rows`` bounds the rows of one file; 0 sets no bound.
        """
        committed = self._committed(layer)
        if version is None:
            version = (max(committed) + 1) if committed else 1
        if version in committed:
            return committed[version]
        path = f"{self.layer_path(layer)}/v={version:06d}.{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
