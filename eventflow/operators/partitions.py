"""Per-partition transforms for logic that no column expression covers.

Prefer column expressions (they stay in the JVM and in generated code).
When a step really needs to see a whole partition at once, for example to
set up an expensive helper once per task, :func:`map_partitions` runs a
function over Arrow record batches of each partition.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The partition functions run in Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each partition's Arrow batches; the output has ``schema``."""
    return df.mapInArrow(fn, schema)


def append_text(column: str, suffix: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition function appending ``suffix`` to a text column (vectorised)."""
    import pyarrow.compute as pc

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch.schema.get_field_index(column)
            texts = pc.binary_join_element_wise(batch.column(index), pa.scalar(suffix), "")
            columns = [texts if i == index else batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return run
