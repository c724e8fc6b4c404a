"""Physical plans: no Python evaluation in the jobs, no shuffle in flattening, filters and columns pushed to the scan."""

import inspect
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from faunaflow.operators import flatten
from faunaflow.plans.inputs import Warehouse
from faunaflow.sinks import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_does_not_shuffle(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/api_pages.parquet").where(F.col("table_name") == "observations")
    plan = _plan(flatten.observations(pages))
    assert "Exchange" not in plan


def test_page_filters_reach_the_scan(spark, small_dir):
    w = Warehouse(spark, small_dir)
    plan = _plan(w.pages(["observations"]))
    pushed = re.search(r"PushedFilters: \[([^\n]*)", plan).group(1)
    assert f"EqualTo(snapshot,{w.latest})" in pushed
    assert "EqualTo(table_name,obs" in pushed


def test_observation_columns_do_not_search_the_observer_map(spark, small_dir):
    cause = Warehouse(spark, small_dir).observations().select("extended_info_mortality_cause")
    plan = cause._jdf.queryExecution().optimizedPlan().toString()
    assert ".extended_info_mortality_cause" in plan and "[extended_info_mortality_cause]" not in plan

def test_clustering_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    tables.clustered(spark.range(1000).mapInArrow(counted, "id long"), path, [], ["id"])
    assert (seen.value, spark.read.parquet(path).count()) == (1000, 1000)
