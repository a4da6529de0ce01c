"""Per-batch committed sinks for streaming results.

``KeyedTable`` keeps the current rows of a streaming result in a versioned
Parquet layer: each micro-batch replaces the rows of the keys it emitted and
writes the next version, named after the batch id.  Writing the same batch
again is a no-op, which makes the sink exactly-once together with the
query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.plans.warehouse import Warehouse


class KeyedTable:
    def __init__(self, warehouse: Warehouse, layer: str, key: list[str], columns: list[str]):
        self.wh = warehouse
        self.layer = layer
        self.key = key
        self.columns = columns

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in self.wh.versions(self.layer):
            return
        batch = batch.persist()
        new = batch.select(*self.columns)
        previous = [v for v in self.wh.versions(self.layer) if v < version]
        if previous:
            spark = self.wh.spark
            old = spark.read.parquet(self.wh.version_path(self.layer, previous[-1])).select(*self.columns)
            # Null-safe key match, so a NULL key is replaced like any other.
            keys = new.select(*[F.col(k).alias(f"_k_{k}") for k in self.key]).distinct()
            cond = None
            for k in self.key:
                c = old[k].eqNullSafe(keys[f"_k_{k}"])
                cond = c if cond is None else cond & c
            kept = old.join(keys, on=cond, how="left_anti")
            new = kept.unionByName(new)
        self.wh.commit(self.layer, new, version=version)
        batch.unpersist()

    def read(self) -> DataFrame | None:
        return self.wh.read(self.layer)


class AppendTable:
    """An append-only streaming result: each micro-batch adds one committed part.

    Part ``batch_id + 1`` is written once; reading takes every committed part
    (optionally only those before a batch), so a replayed batch adds nothing.
    """

    def __init__(self, warehouse: Warehouse, layer: str, schema):
        self.wh = warehouse
        self.layer = layer
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        return self.wh.read_all(self.layer, self.schema, before)

    def committed(self, batch_id: int) -> bool:
        return batch_id + 1 in self.wh.versions(self.layer)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if not self.committed(batch_id):
            self.wh.commit(self.layer, rows, version=batch_id + 1)
