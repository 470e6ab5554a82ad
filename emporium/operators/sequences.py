"""Running positions, previous values and running sums within groups,
without putting a whole group in one task.

A window partitioned by the group key sends every row of a key to one task,
so a key holding a large share of the data stalls the job.  Here rows are
range-partitioned by (key, ordering columns) instead, so a hot key spreads
over several consecutive partitions.  Each partition computes local values
in one pass (``mapInPandas``, no further shuffle); then a summary of the last
key of every partition — one row per partition, so its size is bounded by
the partition count, not the data — yields the offsets that continue a key
from the partitions before it, and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.session import ensure_checkpoint_dir

PID, POS, SEQ, RUN = "_pid", "_pos", "_seq", "_run"


def _local_pass(key: str, prev_cols: list[str], sum_col: str | None):
    """Per partition: position, per-key sequence number, previous values and
    running sum, carrying state across Arrow batches of the partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        pos = 0
        last_key, last_seq, last_run = object(), 0, 0
        last_vals = {c: None for c in prev_cols}
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = pdf[key]
            new_group = keys.ne(keys.shift(1))
            new_group.iloc[0] = not (keys.iloc[0] == last_key)
            group_id = new_group.cumsum()
            seq = pdf.groupby(group_id).cumcount() + 1
            continues = group_id == 0
            seq = seq.where(~continues, seq + last_seq)
            out = pdf.copy()
            out[PID] = pid
            out[POS] = range(pos, pos + n)
            out[SEQ] = seq.astype("int64")
            for c in prev_cols:
                prev = pdf[c].shift(1)
                prev = prev.where(~new_group, None)
                if not new_group.iloc[0]:
                    prev.iloc[0] = last_vals[c]
                out[f"_prev_{c}"] = prev
            if sum_col is not None:
                values = pdf[sum_col].fillna(0).astype("int64")
                running = values.groupby(group_id).cumsum()
                running = running.where(~continues, running + last_run)
                out[RUN] = running.astype("int64")
                last_run = int(out[RUN].iloc[-1])
            pos += n
            last_key = keys.iloc[-1]
            last_seq = int(out[SEQ].iloc[-1])
            for c in prev_cols:
                last_vals[c] = pdf[c].iloc[-1]
            yield out

    return run


def ordered_scan(
    df: DataFrame,
    key: str,
    order: list[str],
    prev_cols: list[str] = (),
    sum_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_seq`` (1-based position within ``key`` by ``order``),
    ``_prev_<c>`` (``c`` of the previous row of the same key, null for the
    first) and, if ``sum_col`` (a non-negative or signed ``long``) is given,
    ``_run`` (its running sum within the key, nulls as 0).  ``key`` must not
    be null and ``order`` must make rows of a key distinct."""
    prev_cols = list(prev_cols)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    range_cols = [F.col(key), *[F.col(c) for c in order]]
    # Without an explicit count, adaptive execution sizes the range
    # partitions (coalescing keeps them contiguous and in order).
    ranged = (df.repartitionByRange(num_partitions, *range_cols) if num_partitions else df.repartitionByRange(*range_cols))
    ranged = ranged.sortWithinPartitions(key, *order)
    fields = list(ranged.schema.fields) + [
        T.StructField(PID, T.IntegerType()),
        T.StructField(POS, T.LongType()),
        T.StructField(SEQ, T.LongType()),
    ]
    fields += [T.StructField(f"_prev_{c}", ranged.schema[c].dataType) for c in prev_cols]
    if sum_col is not None:
        fields.append(T.StructField(RUN, T.LongType()))
    # Checkpointed once, so the summary and the final join read the same
    # partition ids, and a lost executor does not force a recomputation.
    local = ranged.mapInPandas(_local_pass(key, prev_cols, sum_col), T.StructType(fields)).checkpoint(eager=True)

    last_row = F.struct(*[F.col(c) for c in [key, SEQ, *([RUN] if sum_col else []), *prev_cols]])
    summary = local.groupBy(PID).agg(
        F.min_by(F.col(key), F.col(POS)).alias("_first_key"),
        F.max_by(last_row, F.col(POS)).alias("_last"),
    )
    # What a partition's last key has accumulated so far: a running sum over the
    # partitions that end with the same key.
    same_last = Window.partitionBy(F.col("_last")[key]).orderBy(PID).rowsBetween(Window.unboundedPreceding, 0)
    running = {"_seq_offset": SEQ, **({"_run_offset": RUN} if sum_col else {})}
    totals = summary.select("*", *[F.sum(F.col("_last")[c]).over(same_last).alias(name) for name, c in running.items()])
    # A first key that began earlier is the last key of the partition before.
    before = F.lag(F.struct("_last", *running)).over(Window.orderBy(PID))
    carried = totals.select(PID, "_first_key", before.alias("_before"))
    continues = F.col("_before._last")[key] == F.col("_first_key")
    fixups = carried.select(
        F.col(PID).alias("_f_pid"),
        F.col("_first_key").alias("_f_key"),
        *[F.when(continues, F.col("_before")[name]).otherwise(0).alias(name) for name in running],
        *[F.when(continues, F.col("_before._last")[c]).alias(f"_carry_{c}") for c in prev_cols],
    )
    # One row per partition: safe to broadcast whatever the data size.
    joined = local.join(
        F.broadcast(fixups),
        (local[PID] == fixups["_f_pid"]) & (local[key] == fixups["_f_key"]),
        "left",
    )
    first_of_key = F.col(SEQ) == 1
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col(SEQ) + F.coalesce(F.col("_seq_offset"), F.lit(0))).alias(SEQ))
    for c in prev_cols:
        out_cols.append(
            F.when(first_of_key & F.col("_f_key").isNotNull(), F.col(f"_carry_{c}"))
            .otherwise(F.col(f"_prev_{c}"))
            .alias(f"_prev_{c}")
        )
    if sum_col is not None:
        out_cols.append((F.col(RUN) + F.coalesce(F.col("_run_offset"), F.lit(0))).alias(RUN))
    return joined.select(*out_cols)
