"""Every batch job against the reference SQL that sits beside it.

A job ``name`` in ``eventflow.jobs.<module>`` is checked when the module has
a constant ``NAME_SQL``.  Both run over the same tables; rows are compared as
multisets.  The smallest scale and the folder of odd rows (nulls, copies,
repeated keys) are used.
"""

import importlib
import os

import pytest

from oracle import diff

MODULES = ["words", "logins", "members", "sensors", "orders", "actions", "lines", "sequences", "events",
           "feeds", "sales"]


def _cases():
    for module_name in MODULES:
        module = importlib.import_module(f"eventflow.jobs.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    yield pytest.param(module, job, getattr(module, attr), id=f"{module_name}.{job}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", list(_cases()))
def test_job_matches_reference_sql(spark, data_root, folder, module, job, sql):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    result = getattr(module, job)(spark, root)
    assert diff(result, root, sql) == ""


def test_jobs_return_expected_rows(spark, data_root):
    from eventflow.jobs import lines, sequences

    root = os.path.join(data_root, "sf0.001")
    placed = lines.line_custom_partition(spark, root).selectExpr("part", "spark_partition_id() AS pid")
    assert placed.where("part <> pid").count() == 0
    spread = sequences.number_rebalance(spark, root)
    n = spark.read.parquet(os.path.join(root, "word_events.parquet")).count()
    assert spread.count() == n - 10
    assert spread.selectExpr("part = spark_partition_id() AS ok").where("NOT ok").count() == 0


def test_forecast_beats_the_overall_share(spark, data_root):
    from pyspark.sql import functions as F

    from eventflow.jobs import sensors

    rows = sensors.sensor_overheat_forecast(spark, os.path.join(data_root, "sf0.01"))
    hot = F.col("overheated").cast("int")
    n, error, share = rows.agg(F.count("*"), F.avg((F.col("probability") - hot) ** 2), F.avg(hot)).first()
    assert n >= 1000 and error < 0.8 * share * (1 - share)
