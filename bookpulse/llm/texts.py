"""Running a function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# White space of every operator here: the space and the six ASCII controls
# tab to carriage return.  bytes.split() without arguments splits on exactly these.
WORD = r"[^\x20\x09-\x0D]+"
# Rows of an Arrow batch that are worked on, and held with their results, at a time.
SLICE_ROWS = 512


def map_texts(
    docs: DataFrame,
    ids: list[str],
    text: str,
    work: Callable[[], Callable[[list[str]], list]],
    columns: str,
) -> DataFrame:
    """The ``ids`` columns of every row, with columns computed from its text.

    ``work`` is called once per task and returns the function that turns the
    texts of a batch into one list or array per output column (``columns`` is
    their DDL).  A null text counts as empty.
    """
    kept = docs.select(*ids, text)
    schema = StructType([*kept.schema.fields[:-1], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = work()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = function([t or "" for t in part.column(len(ids)).to_pylist()])
                arrays = [part.column(i) for i in range(len(ids))]
                arrays += [pa.array(x, f.type) for x, f in zip(made, list(arrow)[len(ids) :])]
                yield pa.RecordBatch.from_arrays(arrays, names=arrow.names)

    return kept.mapInArrow(run, schema)


def group_count(rows: int, per_group: int) -> int:
    """How many groups of about ``per_group`` rows hold ``rows`` rows."""
    return max(1, -(-rows // per_group))


def hash_group(groups: int, *columns: str) -> Column:
    """A group number from 0 to ``groups`` - 1 by the hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(groups))
