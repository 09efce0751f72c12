"""File-based connectors: streaming delimited input, streaming text output, labelled output."""

from pyspark.sql import functions as F

from eventflow.sinks.files import text_stream_writer, tuple_text, write_tagged, write_tsv
from eventflow.sources.delimited import read_delimited_stream


def test_delimited_stream_to_text_stream(spark, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    # Made-up member lines, including a header and broken lines.
    (incoming / "part-1.txt").write_text("id,name,age\n1,a,30\nx,b,31\n", encoding="utf-8")
    (incoming / "part-2.txt").write_text("3,c\n5,e,33,extra\n", encoding="utf-8")
    split = read_delimited_stream(spark, str(incoming), [("id", "int"), ("name", "string"), ("age", "int")],
                                  max_files_per_trigger=1)
    out, checkpoint = tmp_path / "out", tmp_path / "checkpoint"
    query = (text_stream_writer(split.valid, tuple_text("id", "name", "age"), str(out), str(checkpoint),
                                partitions=2)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    lines = sorted(r.value for r in spark.read.text(str(out)).collect())
    assert lines == ["(1,a,30)", "(5,e,33)"]


def test_tagged_and_tsv_outputs(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    write_tagged(rows.where("id = 1"), str(tmp_path / "out"), "ok")
    write_tagged(rows.where("id = 2"), str(tmp_path / "out"), "late")
    tagged = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.id, r.tag) for r in tagged.collect()) == [(1, "ok"), (2, "late")]
    write_tsv(rows, str(tmp_path / "tsv"), single_file=True)
    write_tsv(rows.where("id = 2"), str(tmp_path / "tsv"), single_file=True)  # replaces earlier output
    back = spark.read.option("sep", "\t").csv(str(tmp_path / "tsv"))
    assert [tuple(r) for r in back.collect()] == [("2", "b")]
    assert len([p for p in (tmp_path / "tsv").iterdir() if p.name.startswith("part-")]) == 1
    assert back.select(F.col("_c0")).count() == 1
