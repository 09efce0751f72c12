"""Missing state and missing shared folders stop a job instead of emptying its result."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType

from eventflow.session import shared_dir
from eventflow.streaming.batch_state import StatefulBatches

NUMBERS = StructType([StructField("n", LongType())])


def test_missing_state_is_an_error(spark, tmp_path):
    job = StatefulBatches(spark, str(tmp_path), states={"total": NUMBERS}, outputs={"rows": NUMBERS, "never": NUMBERS},
                          step=lambda batch, state, batch_id, hold: ({"total": batch.union(state["total"])}, {"rows": batch}))
    assert job.load("total", -1).count() == 0 and job.read("rows").count() == 0
    job(spark.range(3).toDF("n"), 0)
    assert job.load("total", 0).count() == 3 and job.read("rows").count() == 3
    with pytest.raises(AnalysisException):
        job.load("total", 7)
    with pytest.raises(AnalysisException):
        job.read("never")


def test_a_cluster_needs_a_shared_folder():
    settings = {"spark.master": "spark://host:7077"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default))))
