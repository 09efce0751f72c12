"""File sinks: text lines, tab-separated tables and labelled outputs.

Writers run on the executors, one file per partition, so a sink scales with
the cluster.  ``single_file=True`` merges into one file only when a consumer
needs exactly one; that funnels the whole result through one task, so use it
for small results only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def tuple_text(*cols: str) -> Column:
    """``(a,b,...)``: the tuple layout of a printed record."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))


def write_text(df: DataFrame, path: str, line: Column | None = None, *,
               mode: str = "overwrite", partitions: int | None = None,
               single_file: bool = False) -> None:
    """Write one text line per row (``line`` or the frame's only column)."""
    out = df.select((line if line is not None else F.col(df.columns[0])).alias("value"))
    if single_file:
        out = out.coalesce(1)
    elif partitions:
        out = out.repartition(partitions)
    out.write.mode(mode).text(path)


def text_stream_writer(df: DataFrame, line: Column, path: str, checkpoint: str,
                       partitions: int | None = None) -> DataStreamWriter:
    """Streaming text sink with exactly-once file output via its checkpoint."""
    out = df.select(line.alias("value"))
    if partitions:
        out = out.repartition(partitions)
    return (out.writeStream.format("text").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def write_tsv(df: DataFrame, path: str, *, mode: str = "overwrite",
              single_file: bool = False, header: bool = False) -> None:
    """Tab-separated output replacing earlier output at ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("sep", "\t").option("header", header).csv(path)


def insert_positional(df: DataFrame, names: list[str], types: list[str]) -> DataFrame:
    """Rename and cast columns by position to a sink's declared fields."""
    if len(names) != len(df.columns) or len(types) != len(names):
        raise ValueError(f"sink has {len(names)} fields, rows have {len(df.columns)}")
    return df.select(*[F.col(src).cast(t).alias(dst)
                       for src, dst, t in zip(df.columns, names, types)])


def write_outputs(folder: str, shared: DataFrame | None = None, **outputs: DataFrame) -> dict[str, DataFrame]:
    """Write each output to the subfolder of its name, replacing earlier output; returns them as written.

    ``shared`` is a frame that the outputs are taken from; it is computed once for all of them.
    """
    if shared is not None:
        shared.persist()
    try:
        for name, rows in outputs.items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    finally:
        if shared is not None:
            shared.unpersist()
    return {name: rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")
            for name, rows in outputs.items()}


def write_tagged(df: DataFrame, path: str, tag: str) -> None:
    """Write rows under ``tag=<tag>``, replacing earlier ones, so labelled outputs share one folder."""
    df.write.mode("overwrite").parquet(f"{path}/tag={tag}")
