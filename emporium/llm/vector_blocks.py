"""Search of many vectors for many queries, block by block.

Rows and queries are dealt into blocks, and every pair of a block of queries and
a block of rows is one group that a task searches in memory.  Both blocks have a
size limit, so no task or driver ever holds all rows or all queries, and a lost
executor costs the groups it worked on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import store

#: Blocks are no larger than this, and no smaller than needed to keep all cores busy.
MOST_ROWS, LEAST_ROWS = 65_536, 2_048
QUERIES = 2_048


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def store_rows(rows: DataFrame, name: str) -> DataFrame:
    """Store rows with a number, ``position``, that stays the same when a task
    reads them again and that tells apart rows with equal ids."""
    return store(rows.withColumn("position", F.monotonically_increasing_id()), name)


def search_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(queries, rows)`` for every pair of blocks; both tables come from
    ``store_rows``."""
    n_rows, n_queries = rows.count(), queries.count()
    nothing = rows.sparkSession.createDataFrame([], schema)
    if not n_rows or not n_queries:
        return nothing
    wanted = n_rows // (2 * rows.sparkSession.sparkContext.defaultParallelism)
    row_blocks = -(-n_rows // min(MOST_ROWS, max(LEAST_ROWS, wanted)))
    query_blocks = -(-n_queries // QUERIES)

    def deal(df: DataFrame, own: str, n: int, other: str, others: int):
        block = F.pmod(F.xxhash64("position"), F.lit(n)).cast("int").alias(own)
        # Both sides may stem from one table, so their columns are named anew.
        columns = [F.col(c).alias(c) for c in df.columns]
        return df.select(*columns, block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("row_block", "query_block")

    empty = nothing.toArrow()
    return (
        deal(queries, "query_block", query_blocks, "row_block", row_blocks)
        .cogroup(deal(rows, "row_block", row_blocks, "query_block", query_blocks))
        .applyInArrow(lambda q, r: search(q, r) if q.num_rows and r.num_rows else empty, schema)
    )


def best(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def matrices(*columns: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Columns of vectors as matrices of one width; shorter vectors count as
    having zeros at their end."""
    whole = [c.combine_chunks() for c in columns]
    sizes = [np.asarray(c.value_lengths(), np.int64) for c in whole]
    width = max([1, *(int(s.max()) for s in sizes if len(s))])
    made = []
    for column, size in zip(whole, sizes):
        matrix = np.zeros((len(size), width), dtype)
        matrix[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        made.append(matrix)
    return made
