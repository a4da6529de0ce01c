"""Chunked ordered scans and global positions equal a plain scan, also for a key spanning many chunks."""

import random

from pyspark.sql import functions as F

from clipyard.operators import ordered


def test_previous_and_running_sum_across_partitions(spark):
    rnd = random.Random(3)
    # One hot key with most rows, a few small keys, repeated order values and NULL values.
    rows = [("hot", rnd.randint(0, 400), i, rnd.choice([None, 0, 1, 2])) for i in range(3000)]
    rows += [(f"k{j}", rnd.randint(0, 50), i, rnd.choice([None, 5])) for j in range(20) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, t int, seq int, v int")
    # Chunks follow the order: the hot key spans many of them.
    chunked = df.withColumn("c", (F.col("t") / 25).cast("int"))
    assert chunked.filter(F.col("k") == "hot").select("c").distinct().count() > 10
    prev = ordered.with_previous(chunked, "k", "c", ["t", "seq"], "v")
    summed = ordered.with_running_sum(
        prev.withColumn("w", F.coalesce(F.col("v"), F.lit(0))), "k", "c", ["t", "seq"], "w", "run"
    )
    got = {(r.k, r.t, r.seq): (r._prev, r.run) for r in summed.collect()}
    want = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        total, prev_v = 0, None
        for i, r in enumerate(rs):
            total += r[3] or 0
            want[(k, r[1], r[2])] = (prev_v if i else None, total)
            prev_v = r[3]
    assert got == want


def test_global_positions_across_partitions(spark):
    from clipyard.operators import reports

    rnd = random.Random(5)
    rows = [(f"v{i:05d}", rnd.choice([None, rnd.randint(0, 300)])) for i in range(2500)]
    df = spark.createDataFrame(rows, "video_id string, t int")
    old = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.video_id: r.position for r in reports.global_positions(
            df, [F.col("t").desc_nulls_first(), F.col("video_id").asc_nulls_first()]).collect()}
    finally:
        for c, v in old.items():
            spark.conf.set(c, v)
    ordered_rows = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered_rows)}
