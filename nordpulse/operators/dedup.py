"""Pick one row per key by an order column, with map-side combine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str,
                  columns: Sequence[str] | None = None, last: bool = False) -> DataFrame:
    """Keep the row with the smallest (or, with ``last``, largest) ``order`` per key.

    Written as an aggregate (``min_by``/``max_by`` over a struct) rather than a
    ``row_number`` window: the aggregate combines rows inside each input task
    before the shuffle, so a key fetched thousands of times, or one hot key
    holding a third of the table, reaches the exchange as one row per task.
    ``order`` must be unique within a key (``seq``, ``obs_id``) for a
    deterministic result.
    """
    keys = list(keys)
    rest = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    if order not in rest:
        rest.append(order)
    pick = F.max_by if last else F.min_by
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in rest):
        # Fixed-width buffers keep the aggregate hash-based (no sort per task).
        picks = [pick(F.col(c), F.col(order)).alias(c) for c in rest]
        return df.groupBy(*keys).agg(*picks).select(*keys, *rest)
    packed = pick(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_row." + c).alias(c) for c in rest])
