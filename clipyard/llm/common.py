"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.config import checkpoint_root, new_work_dir

# Most rows, or list entries, of a table that may be broadcast (some 20 MB); beyond it a plain join is planned.
BROADCAST_ROWS = 300_000


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def join_small(df: DataFrame, small: DataFrame, on: Column, how: str = "left", size: Column | None = None) -> DataFrame:
    """Join a stored table, by broadcast only if it is small: by its counted rows, or the sum of ``size`` over them."""
    count = small.agg(F.coalesce(F.sum(F.lit(1) if size is None else size), F.lit(0))).first()[0]
    return df.join(F.broadcast(small) if count <= BROADCAST_ROWS else small, on, how)


def uniform(*columns, seed: int) -> Column:
    """A number in (0, 1) drawn from a hash of the columns: the same row always draws the same number."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 53))


def text_batches(batches, rows: int = 512, size: int = 2 << 20):
    """Split Arrow record batches, so that only a few texts or megabytes are worked on at once."""
    for batch in batches:
        waiting = [batch.slice(start, rows) for start in range(0, batch.num_rows, rows)][::-1]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > size:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def utf8(column: pa.Array):
    """The bytes of a string column with nulls as empty, and the offset at which each text starts and the last ends."""
    import numpy as np

    column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    column = pa.concat_arrays([column])
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return body, ends - ends[0] if len(ends) else np.zeros(1, np.int64)


def small_order(numbers):
    """A stable sort of numbers from 0 to below 2**32, by their lower and then their upper 16 bits."""
    import numpy as np

    order = np.argsort((numbers & 0xFFFF).astype(np.uint16), kind="stable")
    if numbers.max(initial=0) < 1 << 16:
        return order
    return order[np.argsort((numbers[order] >> 16).astype(np.uint16), kind="stable")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from Parquet files of their own in the shared checkpoint folder."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
