"""Replaying a stored feed as a stream, in arrival order.

A stored feed (a table with an arrival order) is cut into slices of arrival
order.  Each slice is written by as many tasks as its scan has, and the
streaming query processes it as one micro-batch before the next slice is
written, so every batch holds rows that all arrived after those of earlier
batches.  Streaming jobs sort rows *within* a micro-batch themselves.

Slices are cut at arrival-time quantiles, so they have similar sizes, and
rows with equal arrival time always share a slice.

A slice is written aside and appears under its name at once when it is whole.
A replay stopped at any point therefore goes on with the first slice missing.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import path_exists, rename
from eventflow.sinks.files import write_text
from eventflow.sources.lines import read_line_stream

#: Rows of a slice, at most about; small feeds are cut into the wanted number of slices all the same.
ROWS_PER_SLICE = 5_000_000
#: Arrival time of the row that ends a feed, later than any real one.
END_OF_INPUT = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


class Replay:
    """``table`` delivered as ``stream``, in ``slices`` or more steps of arrival order.

    ``arrival_time`` is a timestamp or integer column giving arrival order;
    rows without one come first.  Slices and the cuts between them are kept
    under ``folder``; a replay given the folder of one that was stopped goes on
    from there.

    ``end`` gives column values of rows that arrive long after all others.  They
    move the watermark of a streaming query past everything that is still open,
    and stay open themselves, so that no query returns them.

    With ``line`` the feed is text: each row is one line, made by that
    expression, and ``stream`` is what the live-feed reader makes of the lines.
    """

    def __init__(self, table: DataFrame, folder: str, *, arrival_time: str, slices: int = 8,
                 end: list[dict[str, object]] | None = None, line: Column | None = None):
        self.spark = table.sparkSession
        self.table = table
        self.folder = folder
        self.arrival = F.col(arrival_time)
        self.is_time = dict(table.dtypes)[arrival_time].startswith("timestamp")
        self.cuts = self._known_cuts(slices)
        self.end = [{arrival_time: END_OF_INPUT, **row} for row in end or []]
        self.line = line
        self.written = 0
        while path_exists(self.spark, self._slice(self.written)):
            self.written += 1
        slices_read = os.path.join(folder, "slice-*")
        self.stream = (self.spark.readStream.schema(table.schema).parquet(slices_read) if line is None
                       else read_line_stream(self.spark, folder=slices_read))

    def run(self, process: Callable[[], object]) -> None:
        """Call ``process``, which handles what ``stream`` has available, after each slice."""
        if self.written:
            process()
        while self.written <= len(self.cuts) + bool(self.end):
            self._write_next()
            process()

    def _slice(self, number: int) -> str:
        return os.path.join(self.folder, f"slice-{number:06d}")

    def _publish(self, rows: DataFrame, path: str, line: Column | None = None) -> None:
        aside = os.path.join(self.folder, f"unfinished-{uuid.uuid4().hex[:12]}")
        if line is None:
            rows.write.parquet(aside)
        else:
            write_text(rows, aside, line)
        rename(self.spark, aside, path)

    def _known_cuts(self, slices: int) -> list[int]:
        path = os.path.join(self.folder, "cuts")
        if not path_exists(self.spark, path):
            self._publish(self.spark.createDataFrame([(self._find_cuts(slices),)], "cuts array<bigint>"), path)
        return list(self.spark.read.schema("cuts array<bigint>").parquet(path).first()["cuts"])

    def _find_cuts(self, slices: int) -> list[int]:
        slices = max(slices, -(-self.table.count() // ROWS_PER_SLICE))
        if slices < 2:
            return []
        position = F.unix_micros(self.arrival) if self.is_time else self.arrival
        quantiles = self.table.agg(
            F.percentile_approx(position, [i / slices for i in range(1, slices)], 1000)).first()[0]
        return sorted({int(q) for q in quantiles or []})

    def _write_next(self) -> None:
        # Bounds compare against the arrival column itself, so the scan of a
        # slice is pruned by Parquet statistics.
        part = self.table
        if self.written > len(self.cuts):
            part = self.spark.createDataFrame([tuple(row.get(name) for name in part.columns) for row in self.end], part.schema)
        elif self.written > 0:
            part = part.where(self.arrival > self._bound(self.cuts[self.written - 1]))
        if self.written < len(self.cuts):
            part = part.where(self.arrival.isNull() | (self.arrival <= self._bound(self.cuts[self.written])))
        self._publish(part, self._slice(self.written), self.line)
        self.written += 1

    def _bound(self, cut: int) -> Column:
        return F.timestamp_micros(F.lit(cut)) if self.is_time else F.lit(cut)
