"""Row blocks for long series: parallel row-count windows without one task per token.

A few tokens hold most bars, so ``Window.partitionBy("token")`` would put each of them
on a single task.  Instead:

1. number the rows of each series with per-(token, day) counts and a prefix sum over
   the small count table, then a row number within each (token, day);
2. cut the numbered rows into blocks of ``block_rows`` rows and copy ``history`` rows
   before and ``future`` rows after each block into it;
3. run the row-count windows partitioned by ``(token, _block)`` and keep only the
   rows each block owns.

Results do not depend on the block size as long as ``history`` and ``future`` cover the
longest window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import epoch_micros

BLOCK = "_block"
OWN = "_own"
ROW = "t"

DEFAULT_BLOCK_ROWS = 65536
DEFAULT_BUCKET_SECONDS = 86400


def number_rows(df: DataFrame, key: str | list[str] = "token", order: str | list[str] = "ts",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS, bucket=None) -> DataFrame:
    """Add ``t``, the zero-based position of each row in its key's ``order``.

    ``order`` must be unique within a key.  Rows are grouped into buckets that are
    monotone in ``order`` (by default: days of the first order column, a time); the
    per-(key, bucket) counts form a small table whose prefix sum gives each bucket's
    first row number, so no task ever sees a whole series.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    if bucket is None:
        step = int(bucket_seconds) * 1_000_000
        bucket = F.floor(epoch_micros(orders[0]) / F.lit(step))
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*orders)
    return (b.join(offsets, [*keys, "_bucket"])
            .withColumn(ROW, (F.col("_start") + F.row_number().over(within) - 1).cast("long"))
            .drop("_bucket", "_start"))


def with_blocks(numbered: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                history: int = 0, future: int = 0) -> DataFrame:
    """Copy each numbered row into every block whose halo needs it.

    Block ``b`` owns rows ``[b*B, (b+1)*B)`` and holds rows ``[b*B - history,
    (b+1)*B + future)``.  With ``history + future <= B`` a row lands in at most two
    blocks.
    """
    size = F.lit(int(block_rows))
    t = F.col(ROW)
    lo = F.greatest(F.floor((t - F.lit(int(future))) / size), F.lit(0)).cast("long")
    hi = F.floor((t + F.lit(int(history))) / size).cast("long")
    return (numbered.withColumn(BLOCK, F.explode(F.sequence(lo, hi)))
            .withColumn(OWN, F.floor(t / size).cast("long") == F.col(BLOCK)))


def block_window(key: str = "token"):
    """Row-ordered window within one block of one key."""
    return Window.partitionBy(key, BLOCK).orderBy(ROW)


def owned(df: DataFrame) -> DataFrame:
    """Keep each row once, from the block that owns it, and drop the block columns."""
    return df.filter(F.col(OWN)).drop(BLOCK, OWN)
