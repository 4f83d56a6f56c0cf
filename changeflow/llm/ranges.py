"""Deal rows to ranges of an id, so that neighbours in id order meet in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges for each shuffle partition; several small ones even out what a partition gets.
RANGES_PER_PARTITION = 4


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_ends(frame: DataFrame, column: str) -> list[int]:
    """Ids that part the rows into about equal ranges, each the last of its range.

    As many as ``RANGES_PER_PARTITION`` times the shuffle partitions, however
    many rows there are.  The last is the greatest id; empty without ids.
    """
    parts = RANGES_PER_PARTITION * shuffle_partitions(frame)
    ids = frame.where(F.col(column).isNotNull())
    # Quantiles come as doubles, which cannot name every long id, so they only say where to part the ids.
    cuts = sorted({int(x) for x in ids.approxQuantile(column, [i / parts for i in range(1, parts)], 0.25 / parts)})
    last = ids.groupBy(range_of(column, [*cuts, 2**63 - 1])[0].alias("range")).agg(F.max(column).alias("last"))
    return sorted(r["last"] for r in last.collect())


def range_of(column: str, ends: list[int], with_next: bool = False) -> Column:
    """Number of the range an id lies in, in a list.

    ``with_next`` adds the following range for an id that ends its own (the
    first range follows the last), so each range also sees the nearest id
    before it.  A null id lies in the first range.
    """
    last = np.array(ends or [0], np.int64)

    @F.pandas_udf("array<int>")
    def place(ids: pd.Series) -> pd.Series:
        values = ids.to_numpy(np.int64)
        own = np.searchsorted(last, values)
        ending = (last[np.minimum(own, len(last) - 1)] == values) & with_next
        return pd.Series([[a, (a + 1) % len(last)] if more else [a] for a, more in zip(own.tolist(), ending.tolist())])

    # Without nulls a batch keeps its whole numbers; with them, pandas would make them doubles.
    return F.when(F.col(column).isNull(), F.array(F.lit(0))).otherwise(place(F.coalesce(column, F.lit(int(last[0])))))
