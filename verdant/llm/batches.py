"""Run array functions over the texts of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from verdant.llm.words import byte_view

BATCH_BYTES = 4 << 20


def balanced(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive slices of about ``size`` bytes of whole texts each."""
    offsets, t = byte_view(texts)[1], 0
    while t < len(texts):
        stop = max(t + 1, int(np.searchsorted(offsets, offsets[t] + size, side="right")) - 1)
        yield slice(t, stop)
        t = stop


def with_columns(df: DataFrame, text: str, added: str, make: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Add the columns that the schema text ``added`` names; columns of those names are replaced.

    ``make`` runs once a task and returns a function from the texts of a batch to the new columns.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    keep = [f for f in df.schema if f.name.lower() not in taken]
    place = df.columns.index(text)
    old = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in balanced(batch.column(place)):
                rows = batch.slice(part.start, part.stop - part.start)
                columns = [rows.column(i) for i in old] + function(rows.column(place))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in keep] + new.names)

    return df.mapInArrow(run, StructType(keep + new.fields))
