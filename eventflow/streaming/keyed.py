"""Per-key running results on streams: one output row per input row.

Spark's native streaming aggregates emit one row per key and micro-batch;
these jobs need one row per event.  Inside a micro-batch the result is the
bucketed prefix plan of the batch jobs (:mod:`eventflow.plans.prefix`); what
earlier batches add per key is carried in a state table and joined in.  A hot
key is therefore spread over tasks, and no Python runs per key.

The input must deliver micro-batches in arrival order (every row of a batch
arrived after every row of earlier batches), as a live feed or
:mod:`eventflow.streaming.replay` does; the order inside a batch is free.
Then the result does not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.plans.prefix import CARRY_KIND, Prefix, merge_carry, ordered_prefix, row_aggregate
from eventflow.streaming.batch_state import StatefulBatches


def carried_prefix(stream: DataFrame, root: str, *, key: str, order: list[str], bucket: Column,
                   prefixes: list[Prefix], include_current: bool,
                   prepare: Callable[[DataFrame], DataFrame],
                   finish: Callable[[DataFrame], DataFrame]) -> StatefulBatches:
    """Micro-batch job over ``stream`` with output ``rows``.

    Each row that ``prepare`` makes of the input gets the columns of :func:`eventflow.plans.prefix.ordered_prefix`,
    over all rows of its key in this and earlier batches; ``finish`` then turns
    them into the rows to write.  The state table ``carry`` has one row per key.
    """
    names = {p.name: f"_ef_carry_{p.name}" for p in prefixes}

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(*[row_aggregate(p).alias(names[p.name]) for p in prefixes])

    prepared = prepare(stream)
    carry_schema = totals(prepared).schema
    output_schema = finish(prepared.withColumns(
        {p.name: F.lit(None).cast(carry_schema[names[p.name]].dataType) for p in prefixes})).schema

    def step(batch, previous, _batch_id, _hold):
        batch = prepare(batch)
        within = ordered_prefix(batch, keys=[key], order=[F.col(c) for c in order], bucket=bucket,
                                prefixes=prefixes, include_current=include_current)
        earlier = previous["carry"].withColumnRenamed(key, "_ef_key")
        rows = within.join(earlier, F.col(key).eqNullSafe(F.col("_ef_key")), "left").withColumns(
            {p.name: merge_carry(p, F.col(names[p.name]), F.col(p.name)) for p in prefixes})
        carry = previous["carry"].unionByName(totals(batch)).groupBy(key).agg(
            *[row_aggregate(Prefix(p.name, CARRY_KIND[p.kind], F.col(names[p.name]))).alias(names[p.name])
              for p in prefixes])
        return {"carry": carry}, {"rows": finish(rows)}

    return StatefulBatches(stream.sparkSession, root, states={"carry": carry_schema},
                           outputs={"rows": output_schema}, step=step)
