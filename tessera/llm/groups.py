"""Arrow functions over groups of rows, many groups to a task.

``groupBy().applyInArrow()`` opens a stream for every group, which costs more than the
work when most groups hold two rows. Here Spark deals out and sorts the rows by the
group's key, and one Arrow stream per task is cut into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _runs(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions where a new key begins, with 0 and the number of rows."""
    n = table.num_rows
    new = np.zeros(max(0, n - 1), dtype=bool)
    for key in keys:
        column = table.column(key).combine_chunks()
        new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(new) + 1, [n]])


def _per_group(fn: Callable[[pa.Table], pa.Table], keys: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not table.num_rows:
                continue
            if held:
                last = held[-1]
                same = all(last.column(k)[-1] == table.column(k)[0] for k in keys)
                runs = _runs(table, keys)
                if same and len(runs) == 2:
                    held.append(table)
                    continue
                cut = int(runs[1]) if same else 0
                yield from fn(pa.concat_tables([*held, table.slice(0, cut)])).to_batches()
                table, held = table.slice(cut), []
            runs, done = _runs(table, keys), []
            for a, b in zip(runs[:-2], runs[1:-1], strict=True):
                done.append(fn(table.slice(a, b - a)))
            if done:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
            held = [table.slice(int(runs[-2]))]
        if held:
            yield from fn(pa.concat_tables(held)).to_batches()

    return run


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of every key; ``keys`` hold no nulls. A group must fit in memory."""
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_per_group(fn, keys), schema)
