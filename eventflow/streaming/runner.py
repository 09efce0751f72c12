"""Running streaming queries to files with checkpoints.

Every streaming job writes through a checkpointed sink: the file sink keeps
a log of committed files, so a query stopped at any point and restarted on
the same checkpoint neither loses nor repeats output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_to_files(stream: DataFrame, out_path: str, checkpoint: str, *, fmt: str = "parquet",
                   available_now: bool = True, processing_time: str | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Start appending ``stream`` to files at ``out_path``."""
    writer = (stream.writeStream.format(fmt).option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_files(stream: DataFrame, out_path: str, checkpoint: str, *,
                 fmt: str = "parquet") -> StreamingQuery:
    """Process everything available now, then stop; returns the finished query."""
    query = start_to_files(stream, out_path, checkpoint, fmt=fmt)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_writer(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """The same for a writer that is set up otherwise, such as one with ``foreachBatch``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_output(spark: SparkSession, out_path: str, like: DataFrame) -> DataFrame:
    """Committed rows of a file sink, with the schema of the stream ``like``."""
    return spark.read.schema(like.schema).parquet(out_path)
