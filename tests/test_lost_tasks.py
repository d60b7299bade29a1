"""Test task retries in a separate Spark application where each task calling the model crashes once."""

import json
import os
import subprocess
import sys
from pathlib import Path

from docferry.queries.catalog import expected_sql
from docferry.queries.common import versioned_overview, written_by
from docferry.queries.indexing import maintenance, versioned
from docferry.sinks.table_indexes import VersionedIndex
from tests.helpers import assert_same_rows, run_sql

# The package is not on the workers' Python path, so it must ship its own code to them.
DRIVER_SCRIPT = """
import json, os, sys

package_root, data_dir, scratch, index_path = sys.argv[1:]
sys.path.insert(0, package_root)

from pyspark import TaskContext
from pyspark.sql import SparkSession

from docferry.clients.offline import DigestModel
from docferry.operators.selection import NestedSelection
from docferry.plans.arguments import JobArguments
from docferry.plans.reindex import reindex
from docferry.queries.common import table
from docferry.sinks.table_indexes import VersionedIndex

def dying_model():
    if TaskContext.get().attemptNumber() == 0:
        open(f"{index_path}-death", "w").close()
        os._exit(1)
    return DigestModel()

spark = (
    SparkSession.builder.master("local[4,3]")
    .config("spark.ui.enabled", "false")
    .config("spark.checkpoint.dir", scratch)
    .config("spark.sql.shuffle.partitions", "3")
    .config("spark.sql.adaptive.enabled", "false")
    .getOrCreate()
)
index = VersionedIndex(spark, index_path, table(spark, data_dir, "resume_index"), run="test")
arguments = JobArguments(NestedSelection(("PUBLIC", "LIMITED")), with_embedding=True)
report = reindex(table(spark, data_dir, "accounts"), arguments, index, dying_model)
print(json.dumps(report.summary()))
"""


def test_task_retries_do_not_affect_index_or_counters(spark, datasets, tmp_path):
    data_dir = datasets["sf0.01"]
    index_path = str(tmp_path / "index")
    driver_args = [
        str(Path(__file__).parents[1]),
        data_dir,
        (tmp_path / "shared").as_uri(),
        index_path,
    ]
    result = subprocess.run(
        [sys.executable, "-c", DRIVER_SCRIPT, *driver_args],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert Path(f"{index_path}-death").exists()

    index = VersionedIndex(spark, index_path, run="test")
    actual_df = versioned_overview(
        index.read(), written_by(index), "country", "summary", "vector"
    )
    assert_same_rows(
        actual_df, run_sql(expected_sql(versioned.reindex_with_embedding), data_dir)
    )
    report = json.loads(result.stdout.splitlines()[-1])
    expected_counters = run_sql(
        expected_sql(maintenance.reindex_replay_counters), data_dir
    ).sort_by("pass_no")
    for counter in ("docs_indexed", "version_conflicts", "docs_failed"):
        assert report[counter] == expected_counters[counter][0].as_py()
