"""What several operators of this package share: intermediate tables, result columns,
memo tables for words, and whole groups out of a stream of Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder, and read back.

    Later jobs start from the files, so a lost executor costs its tasks and not the lineage.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_results(df: DataFrame, row: str, results: dict[str, Column]) -> DataFrame:
    """The columns held in struct ``row``, and the results; a result replaces a column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(row)[name].alias(name) for name in df.schema[row].dataType.names if name.lower() not in taken]
    return df.select(*kept, *(column.alias(name) for name, column in results.items()))


class Memo(dict):
    """A dict that computes missing values, and starts anew at ``most`` entries to bound its memory."""

    def __init__(self, compute: Callable, most: int = 200_000):
        super().__init__()
        self.compute = compute
        self.most = most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def release_memory() -> None:
    """Give back what Arrow holds in reserve: a worker lives on for tasks of other kinds."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by their first ``keys`` integer columns.

    Many groups come in one table, so that small groups can be handled together; only the
    group that a batch may continue is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = group_starts(batch, keys)
        last = int(ends[-1])
        first = held[0] if held else batch
        opens = held and any(first.column(k)[0].as_py() != batch.column(k)[0].as_py() for k in range(keys))
        if opens:
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(rows: pa.RecordBatch | pa.Table, keys: int) -> np.ndarray:
    """Row numbers at which a group begins, in rows sorted by their first ``keys`` columns."""
    changed = np.zeros(rows.num_rows, bool)
    changed[:1] = True
    for k in range(keys):
        values = rows.column(k).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(k).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)
