"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from docferry.clients.offline import DigestModel
from docferry.operators import versioning
from docferry.operators.documents import build_upsert_envelopes, build_versioned_actions
from docferry.operators.embedding import Embedder, embed_documents
from docferry.operators.selection import NestedSelection, TopLevelSelection
from docferry.operators.skew import bloom_filter_rows
from docferry.queries.catalog import all_queries
from docferry.queries.common import create_empty_index, table, copy_upsert_index
from tests.helpers import explain_plan

QUERIES = all_queries()


@pytest.fixture
def accounts(spark, datasets, settings):
    settings({"spark.sql.maxMetadataStringLength": "100000"})
    return table(spark, datasets["sf0.001"], "accounts")


def get_scan_detail(df, name):
    return " ".join(re.findall(f"{name}: (.*)", explain_plan(df)))


def test_all_filters_are_pushed_down(accounts):
    nested_df = NestedSelection(("A", "B"), ("ROW",), 1, 2).apply(accounts)
    top_level = TopLevelSelection(("A", "B"), ("C", "D"), "2024-01-01", "2024-02-01")
    pushed_filters = get_scan_detail(
        nested_df.union(top_level.apply(accounts)), "PushedFilters"
    )
    for expected in (
        "In(esDocument.state",
        "Not(EqualTo(esDocument.country,US))",
        "Or(GreaterThanOrEqual(esDocument.lastModified,1)",
        "LessThan(esDocument.jsLastAppliedDate,2)",
        "In(state",
        "In(country",
        "GreaterThanOrEqual(lastModifiedDate",
        "LessThanOrEqual(lastModifiedDate",
    ):
        assert expected in pushed_filters


def test_dropped_fields_are_pruned_from_scan(accounts):
    read_schema = get_scan_detail(
        versioning.get_latest_actions(build_versioned_actions(accounts, "record_id")),
        "ReadSchema",
    )
    assert "summary" in read_schema and "allJobDescs" not in read_schema


def test_load_report_prunes_document_bodies(accounts):
    actions_df = build_versioned_actions(
        NestedSelection(("A",)).apply(accounts), "record_id"
    )
    assert "summary" not in get_scan_detail(
        versioning.headers(actions_df), "ReadSchema"
    )


@pytest.mark.parametrize(
    "name",
    [
        "align_experiences",
        "approx_slice_sizes",
        "audit_array_lengths",
        "extract_labels",
        "incremental_window_misses",
        "index_leftovers",
        "normalize_skills",
        "reconcile_index",
        "reindex_by_arguments",
        "reindex_dry_run",
        "selection_funnel",
        "selection_variant_diff",
        "validate_source_records",
        "vector_coverage",
    ],
)
def test_reports_prune_unused_text_columns(spark, datasets, accounts, name):
    read_schema = get_scan_detail(
        QUERIES[name](spark, datasets["sf0.001"]), "ReadSchema"
    )
    assert (
        read_schema
        and "summary" not in read_schema
        and "experiences" not in read_schema
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name.startswith(("filter_", "normalize_", "model_payload_"))
    ],
)
def test_selection_and_normalization_avoid_shuffles_and_python_udfs(
    spark, datasets, name
):
    plan = explain_plan(QUERIES[name](spark, datasets["sf0.001"]))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_embedding_uses_single_python_udf_node(spark, datasets):
    plan = explain_plan(QUERIES["attach_vector"](spark, datasets["sf0.001"]))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


def test_embedding_reads_only_payload_fields(accounts):
    vectors_df = embed_documents(accounts, Embedder(DigestModel)).select(
        "record_id", "vector"
    )
    read_schema = get_scan_detail(vectors_df, "ReadSchema")
    assert "allJobDescs" in read_schema and "experiences" not in read_schema


def test_latest_actions_use_partial_aggregation_before_shuffle(accounts):
    plan = explain_plan(
        versioning.get_latest_actions(build_versioned_actions(accounts, "record_id"))
    )
    assert "partial_min_by" in plan and len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def walk_scan_ancestors(node, ancestors=()):
    """Yield each physical plan leaf with the names of its ancestors below the nearest join."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    if not children:
        yield node.toString(), ancestors
    for child in children:
        child_ancestors = (
            () if "Join" in node.nodeName() else (*ancestors, node.nodeName())
        )
        yield from walk_scan_ancestors(child, child_ancestors)


@pytest.mark.parametrize("partitions", ["3", "8", "20"])
def test_lookup_does_not_shuffle_or_sort_index(
    spark, datasets, accounts, settings, as_on_a_cluster, partitions
):
    index = copy_upsert_index(spark, datasets["sf0.001"], bucketed=True)
    upserts_df = build_upsert_envelopes(accounts, "record_id")
    index.merge(upserts_df)
    settings({"spark.sql.shuffle.partitions": partitions})
    index.merge(upserts_df.filter("accountId % 2 = 0"))

    matched_df = index.table.lookup(upserts_df)
    scans = walk_scan_ancestors(
        matched_df._jdf.queryExecution().executedPlan().initialPlan()
    )
    operators = [ancestors for scan, ancestors in scans if index.table.path in scan]
    assert len(operators) == 2 and not {"Exchange", "Sort"} & {
        *operators[0],
        *operators[1],
    }
    assert (
        matched_df.count() == upserts_df.select("accountId").dropna().distinct().count()
    )


def test_replay_shuffles_no_bodies_and_incremental_load_writes_only_changes(
    spark, accounts
):
    index = create_empty_index(spark, bucketed=True)
    actions_df = build_versioned_actions(accounts, "record_id")
    n_documents = index.merge(actions_df).count()
    assert (
        bloom_filter_rows(actions_df, index.winners(actions_df).drop("error")).count()
        == 0
    )

    increment = (F.col("_id") % 10 == 0).cast("bigint")
    updated_df = versioning.filter_writable(actions_df).withColumn(
        "version", F.col("version") + increment
    )
    n_changed = bloom_filter_rows(
        updated_df, index.winners(updated_df).drop("error")
    ).count()
    index.merge(updated_df)
    row_counts = [
        spark.read.parquet(path).count() for path in index.table.folders_in_use()
    ]
    assert row_counts == [n_documents, n_changed] and 0 < n_changed < n_documents / 4
