"""Micro-batch jobs whose state is carried as versioned tables.

Some stream semantics cannot be expressed with Spark's built-in stateful
operators: a watermark that advances with *every row* (not once per
micro-batch) over all keys, windows that must return late rows instead of
dropping them, patterns whose matches depend on rows of other keys.  These
jobs run as ``foreachBatch`` steps.  Each step gets the batch and the state
left by the previous batch, computes with ordinary (distributed) batch
operators, and returns its outputs and the new state.

Exactly once: outputs of batch ``b`` go to ``.../out/<name>/batch=<b>`` and
state to ``.../state/<name>/v=<b>``, both overwritten if ``b`` is re-run
after a failure, and batch ``b`` always reads version ``b - 1``.  A stop and
restart on the same checkpoint and folder therefore neither loses nor repeats
rows.  :meth:`StatefulBatches.finish` runs the end-of-input step (closing
what is still open) when a finite stream has been fully consumed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from eventflow.session import path_exists

Hold = Callable[[DataFrame], DataFrame]
Step = Callable[[DataFrame, dict[str, DataFrame], int, Hold],
                tuple[dict[str, DataFrame], dict[str, DataFrame]]]
Finish = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


class StatefulBatches:
    """Drive a ``foreachBatch`` step with versioned state and idempotent outputs."""

    def __init__(self, spark: SparkSession, root: str, *, states: dict[str, StructType],
                 outputs: dict[str, StructType], step: Step, finish: Finish | None = None):
        self.spark = spark
        self.root = root
        self.states = states
        self.outputs = outputs
        self.step = step
        self.final_step = finish

    # -- paths -----------------------------------------------------------
    def _state_path(self, name: str, version: int) -> str:
        return os.path.join(self.root, "state", name, f"v={version:012d}")

    def _out_path(self, name: str, batch: str) -> str:
        return os.path.join(self.root, "out", name, f"batch={batch}")

    # -- state -----------------------------------------------------------
    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.states[name])

    def load(self, name: str, version: int) -> DataFrame:
        """State ``name`` as left by batch ``version`` (empty before the first).

        A version that is missing is an error: going on without it would drop
        open windows and totals.
        """
        if version < 0:
            return self._empty(name)
        return self.spark.read.schema(self.states[name]).parquet(self._state_path(name, version))

    def latest_version(self) -> int:
        """Id of the last batch that saved state, or -1."""
        first = next(iter(self.states))
        try:
            found = (self.spark.read.parquet(os.path.join(self.root, "state", first))
                     .agg(F.max("v")).first()[0])
        except AnalysisException:
            return -1
        return -1 if found is None else int(found)

    # -- driving ---------------------------------------------------------
    def _finished_marker(self) -> str:
        return os.path.join(self.root, "state", "_finished")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_finished():
            raise RuntimeError(f"input of {self.root} already ended; start a new job folder")
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            """Keep ``df`` cached while this batch's outputs and state are written."""
            held.append(df.persist())
            return df

        batch = hold(batch)
        try:
            previous = {name: self.load(name, batch_id - 1) for name in self.states}
            new_states, outs = self.step(batch, previous, batch_id, hold)
            self._write(outs, f"{batch_id:012d}")
            for name, df in new_states.items():
                df.select(*self.states[name].fieldNames()).write.mode("overwrite").parquet(
                    self._state_path(name, batch_id))
        finally:
            for df in held:
                df.unpersist()

    def _write(self, outs: dict[str, DataFrame], batch: str) -> None:
        for name, df in outs.items():
            df.select(*self.outputs[name].fieldNames()).write.mode("overwrite").parquet(
                self._out_path(name, batch))

    def finish(self) -> None:
        """End of input: let the finish step close everything still open.

        A batch that the stream's checkpoint (``checkpoint`` in the job's folder)
        has committed must have left its state; without it this is an error.
        """
        if self.final_step is None:
            return
        version = self.latest_version()
        if path_exists(self.spark, os.path.join(self.root, "checkpoint", "commits", str(version + 1))):
            raise FileNotFoundError(f"{self.root} has lost the state of batch {version + 1}")
        state = {name: self.load(name, version) for name in self.states}
        self._write(self.final_step(state), "final")
        self.spark.createDataFrame([(version,)], "last_batch long").write.mode("overwrite").parquet(
            self._finished_marker())

    def _is_finished(self) -> bool:
        try:
            self.spark.read.schema("last_batch long").parquet(self._finished_marker())
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        """All committed rows of output ``name`` (none before the first batch)."""
        path = os.path.join(self.root, "out", name)
        try:
            found = (self.spark.read.schema(self.outputs[name]).option("basePath", path)
                     .parquet(os.path.join(path, "batch=*")))
            return found.select(*self.outputs[name].fieldNames())
        except AnalysisException:
            if self.latest_version() >= 0:
                raise
            return self.spark.createDataFrame([], self.outputs[name])


def run_batches(stream: DataFrame, job: StatefulBatches, checkpoint: str, *,
                available_now: bool = True, end_of_input: bool = True):
    """Run ``job`` over ``stream``.

    With ``available_now`` the query processes what is there and stops; with
    ``end_of_input`` as well, the input is then taken to have ended and
    :meth:`StatefulBatches.finish` closes what is open (after which the job
    accepts no more batches).  Otherwise the running query is returned.
    """
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if end_of_input:
        job.finish()
    return query
