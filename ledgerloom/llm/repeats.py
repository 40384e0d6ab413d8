"""Rows whose key occurs more than once, found without gathering the rows of a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _equal_neighbours(key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last_key, last_kept = None, None, False  # the last row waits for its successor
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            keep = np.zeros(len(keys), bool)
            same = keys[1:] == keys[:-1]
            keep[1:] |= same
            keep[:-1] |= same
            if held is None:
                keep[0] = True  # the partition before may end with the same key
            elif keys[0] == last_key:
                keep[0] = last_kept = True
            if held is not None and last_kept:
                yield held
            yield batch.slice(0, len(keys) - 1).filter(pa.array(keep[:-1]))
            held, last_key, last_kept = batch.slice(len(keys) - 1), keys[-1], bool(keep[-1])
        if held is not None:
            yield held  # the next partition may begin with the same key

    return run


def with_repeated_key(rows: DataFrame, key: str, tiebreak: list[str]) -> DataFrame:
    """Rows of ``rows`` whose ``key``, a number, occurs more than once, and a few others.

    The rows are range-partitioned and sorted by key and ``tiebreak``, so one
    key may fill many partitions, and each row is only compared with its
    neighbours.  The first and the last row of a partition are always kept, as
    their neighbours are elsewhere: up to two rows per partition are kept
    although their key is unique.
    """
    ordered = rows.repartitionByRange(key, *tiebreak).sortWithinPartitions(key, *tiebreak)
    return ordered.mapInArrow(_equal_neighbours(key), rows.schema)
