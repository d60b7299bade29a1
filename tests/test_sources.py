import pytest
from pyspark.sql.types import StructType

from docferry.audits.exports import profile_json_fields
from docferry.sources.collection import (
    SchemaError,
    read_collection,
    schema_from_file,
    schema_from_table,
)
from docferry.sources.json_lines import (
    conform_lines,
    ingest_export,
    read_inferred,
    read_lines,
)
from tests.helpers import collect_by_key

SCHEMA = """id bigint, n int, at timestamp_ntz,
    doc struct<tags: array<string>, more: map<string, string>>"""

# Synthetic lines that are deliberately malformed or violate the schema.
BAD_LINES = [
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": 99999999999999999999}',
    '{"n": 3000000000}',
    '{"at": "last week"}',
    '{"at": 5}',
    '{"doc": ""}',
    '{"doc": []}',
    '{"doc": {"tags": "alone"}}',
    '{"doc": {"tags": [1]}}',
    '{"doc": {"more": {"k": false}}}',
    '{"id": 1,}',
    '{"id": 1} // note',
    '{"id": 1}, null',
    '{"id":1}],"x":[2',
    '{"id":1}],"end":true}',
    '{"id":1},"value":{"id":2}',
    '{"id":1}},"x":{"value":{"id":2}',
    '{"id":1}}}',
    "text with a\rcarriage return",
]


def export(directory, lines):
    directory.mkdir()
    (directory / "part.json").write_bytes("\n".join(lines).encode())
    return str(directory)


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    valid_lines = [
        '{"id": 1, "doc": {"tags": ["7", null], "more": {"k": "v"}, "x": 1}}',
        ' {"id": 2} ',
    ]
    schema = StructType.fromDDL(SCHEMA)
    input_dir = export(tmp_path / "in", [*valid_lines, "", " \t", *BAD_LINES])
    parsed = ingest_export(spark, input_dir, schema, str(tmp_path / "out"))

    assert sorted(row.bad_line for row in parsed.quarantine.collect()) == sorted(
        BAD_LINES
    )
    assert parsed.records.schema == schema
    documents = {
        key: row["doc"] for key, row in collect_by_key(parsed.records, "id").items()
    }
    assert documents == {1: {"tags": ["7", None], "more": {"k": "v"}}, 2: None}


def test_schema_inference_keeps_rare_fields_and_widens_mixed_types(spark, tmp_path):
    lines = ['{"id": 1, "number": 1, "mixed": 7}'] * 3000
    lines += [
        '{"id": 2, "number": 1.5, "mixed": "x", "rare": {"a": true}}',
        '{"id": 3, "cut',
    ]
    inferred_df = read_inferred(spark, export(tmp_path / "in", lines))
    assert dict(inferred_df.dtypes) == {
        "id": "bigint",
        "mixed": "string",
        "number": "double",
        "rare": "struct<a:boolean>",
    }
    assert inferred_df.count() == 3001


def test_duplicate_json_keys_do_not_drop_rows_or_fields(spark, tmp_path):
    lines = [
        '{"id": 1, "version": 1}',
        '{"id": 2, "esDocument": {"state": "A", "state": "B", "headline": "h"}}',
        '{"id": 3, "version": "3", "x": {"k": 1, "k": 1}}',
        '{"id": 4}],"x":[2',
    ]
    actual = collect_by_key(
        read_inferred(spark.newSession(), export(tmp_path / "in", lines)), "id"
    )
    assert {key: row["version"] for key, row in actual.items()} == {
        1: "1",
        2: None,
        3: "3",
    }
    assert actual[2]["esDocument"] == {"state": "B", "headline": "h"}

    lines_df = spark.newSession().createDataFrame(
        enumerate(lines), "line_id long, raw_line string"
    )
    field_stats = profile_json_fields(lines_df, StructType()).collect()
    counts = {row.path: row.n_lines for row in field_stats}
    assert (counts["id"], counts["x"], counts["esDocument.headline"]) == (3, 1, 1)


def test_conform_lines_preserves_declared_types_and_adds_unknown_fields(
    spark, tmp_path
):
    lines = [
        '{"id": "1", "n": 3, "doc": {"tags": "alone", "Tags": 1, "new": {}}}',
        '{"id": 2, "doc": {"tags": [1, {"a": null}], "more": {"k": 2}}, "at": "2024-01-02T03:04"}',
        '{"id": 3, "n": 3000000000}',
        '{"id": 4, "doc": {"tags": {}}}',
        '{"id": 5, "at": "last week", "doc": "withheld"}',
    ]
    lines_df = read_lines(spark, export(tmp_path / "in", lines))
    conform_lines(lines_df, StructType.fromDDL(SCHEMA)).write.parquet(
        str(tmp_path / "out")
    )
    actual = collect_by_key(
        spark.read.parquet(str(tmp_path / "out")).select("record.*"), "id"
    )

    assert actual[1]["doc"] == {
        "tags": ["alone"],
        "more": None,
        "Tags_2": 1,
        "new": "{}",
    }
    assert (actual[2]["doc"]["tags"], actual[2]["doc"]["more"]) == (
        ["1", '{"a":null}'],
        {"k": "2"},
    )
    reasons = {key: row["_misfit"] for key, row in actual.items() if row["_misfit"]}
    assert reasons == {
        3: "wrong_type: $.n",
        4: "wrong_type: $.doc.tags",
        5: "wrong_type: $.at",
    }


@pytest.mark.parametrize("source_format", ["parquet", "json", "orc"])
def test_stored_schema_drops_extra_fields_and_null_fills_missing(
    spark, tmp_path, source_format
):
    path = str(tmp_path / "in")
    declared_schema = StructType.fromDDL("doc struct<a: bigint, absent: string>")
    spark.sql("SELECT named_struct('a', 1L, 'b', 2L) AS doc").write.save(
        path, source_format
    )
    (tmp_path / "schema.json").write_text(declared_schema.json())
    schema = schema_from_file(spark, str(tmp_path / "schema.json"))

    assert read_collection(spark, path, source_format, schema).first().doc == (1, None)
    assert read_collection(spark, path, source_format).first().doc == (1, 2)


@pytest.mark.parametrize(
    "text", [None, "", "[]", '{"type": "struct"}', '{"fields": [{"name": 1}]}']
)
def test_missing_or_invalid_schema_file_raises(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "schema.json").write_text(text)
    with pytest.raises(SchemaError):
        schema_from_file(spark, str(tmp_path / "schema.json"))


def test_unknown_schema_key_raises(spark, datasets):
    with pytest.raises(SchemaError, match="accounts_v0"):
        schema_from_table(
            spark, f"{datasets['empty']}/source_schemas.parquet", "accounts_v0"
        )
