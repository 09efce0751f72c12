"""Unbounded feeds of text lines.

A live feed is read either from a watched folder (each new file's lines,
``maxFilesPerTrigger`` files per micro-batch) or from a socket.  Both give
one ``value`` column, one row per line, so downstream jobs do not care
which.  The socket reader keeps no replayable log, so it suits tests and
demos; production feeds land in a folder or a message queue first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_line_stream(spark: SparkSession, *, folder: str | None = None, host: str | None = None,
                     port: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of lines (``value``) from a watched ``folder`` or a ``host:port`` socket."""
    if folder is not None:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(folder)
    if host is None or port is None:
        raise ValueError("give a folder, or a host and a port")
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as a table (``value``)."""
    return spark.read.text(path)
