"""Test task retries in a separate Spark application where every Python task fails once."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from docferry.llm import queries
from tests.helpers import assert_same_rows

QUERY_NAMES = ["repeated_passages", "near_duplicate_groups", "quality_verdicts"]

# The package is not on the workers' Python path, so it must ship its own code to the executors.
DRIVER_SCRIPT = """
import os, sys

package_root, data_dir, folder, *names = sys.argv[1:]
sys.path.insert(0, package_root)

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from docferry.llm import queries

map_in_arrow = DataFrame.mapInArrow

def map_and_die_once(rows, function, schema):
    def dying(batches):
        yield from function(batches)
        if TaskContext.get().attemptNumber() == 0:
            open(f"{folder}/death", "w").close()
            os._exit(1)

    return map_in_arrow(rows, dying, schema)

DataFrame.mapInArrow = map_and_die_once
spark = (
    SparkSession.builder.master("local[4,3]")
    .config("spark.ui.enabled", "false")
    .config("spark.checkpoint.dir", f"{folder}/shared")
    .config("spark.sql.shuffle.partitions", "3")
    .getOrCreate()
)
for name in names:
    getattr(queries, name)(spark, data_dir).write.parquet(f"{folder}/{name}")
assert not spark.sparkContext._jsc.getPersistentRDDs(), "something lives only on the executors"
"""


def test_task_retries_do_not_change_results(spark, datasets, tmp_path):
    data_dir = datasets["sf0.001"]
    process = subprocess.run(
        [
            sys.executable,
            "-c",
            DRIVER_SCRIPT,
            Path(__file__).parents[2],
            data_dir,
            tmp_path,
            *QUERY_NAMES,
        ],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr[-3000:]
    assert (tmp_path / "death").exists()
    for name in QUERY_NAMES:
        assert_same_rows(
            getattr(queries, name)(spark, data_dir), pq.read_table(tmp_path / name)
        )
