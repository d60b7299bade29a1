import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docferry.audits.collection import find_mismatched_job_lists
from docferry.functions import payload
from docferry.functions.nested import Field
from docferry.operators import documents
from docferry.operators.model_io import encode_payloads
from tests.helpers import collect_rows
from tests.records import make_df, record, records

EMPTY_PAYLOAD = {
    "accountId": None,
    "experiences": [],
    "summary": "",
    "additionalInfo": "",
    "skills": [],
    "educations": [],
    "occupationNames": [],
    "certificationsTitles": [],
}


def encode_first_payload(df, layout="parallel"):
    return json.loads(encode_payloads(df, "record_id", layout).first().resume_json)


def make_single_document_df(spark, document_schema, document):
    schema = f"record_id bigint, version bigint, esDocument struct<{document_schema}>"
    return make_df(
        spark, schema, [{"record_id": 1, "version": 1, "esDocument": document}]
    )


@pytest.mark.parametrize(
    ("descriptions", "titles", "companies", "experiences", "is_reported"),
    [
        (["d", "e"], ["t", "u"], ["c", "b"], [["d", "t", "c"], ["e", "u", "b"]], False),
        (["d", "e"], ["t", "u"], ["c"], [["d", "t", ""], ["e", "u", ""]], False),
        (["d", "e"], ["t"], ["c"], [["", "", "c"]], True),
        (["d"], None, None, [], True),
        (None, [], ["c", "b"], [["", "", "c"], ["", "", "b"]], False),
        (None, None, None, [], False),
        ([None], ["t"], [None], [[None, "t", None]], False),
        ([], [], [None], [["", "", None]], False),
    ],
)
def test_job_lists_are_zipped_only_when_lengths_match(
    spark, descriptions, titles, companies, experiences, is_reported
):
    job_lists = {
        "allJobDescs": descriptions,
        "allNormalizedJobTitles": titles,
        "anycompany": companies,
    }
    df = records(spark, record(1, 1, **job_lists))
    assert [
        list(job.values()) for job in encode_first_payload(df)["experiences"]
    ] == experiences
    assert find_mismatched_job_lists(df).count() == is_reported


@pytest.mark.parametrize("layout", ["parallel", "structured"])
def test_fields_missing_from_schema_are_treated_as_null(spark, layout):
    df = make_single_document_df(spark, "other: int", {"other": 1})
    assert encode_first_payload(df, layout) == EMPTY_PAYLOAD

    def get_payload_dtypes(source_df):
        return source_df.select(
            payload.build_model_payload(Field.of(source_df, "esDocument"), layout)
        ).dtypes

    assert get_payload_dtypes(df)[0][1] == get_payload_dtypes(records(spark))[0][1]


def test_null_or_incomplete_array_elements_get_defaults(spark):
    document = {"allAttrs": {"skills": [None, {"label": "a"}]}}
    df = make_single_document_df(
        spark, "allAttrs: struct<skills: array<struct<label: string>>>", document
    )
    assert encode_first_payload(df)["skills"] == [
        {"label": "", "monthsOfExperience": 0},
        {"label": "a", "monthsOfExperience": 0},
    ]


def test_parses_json_arrays_and_objects_inferred_as_strings(spark):
    attributes_json = '{"skills": [{"label": "a", "monthsOfExperience": 3}]}'
    document = {"anycompany": '["c"]', "allAttrs": attributes_json}
    actual = encode_first_payload(
        make_single_document_df(spark, "anycompany: string, allAttrs: string", document)
    )
    assert actual["experiences"] == [
        {"jobDescription": "", "jobTitle": "", "company": "c"}
    ]
    assert actual["skills"] == [{"label": "a", "monthsOfExperience": 3}]


def test_unknown_fields_of_any_type_and_case_pass_through(spark):
    passthrough_fields = {"ALLJOBDESCS2": 1, "tags": {"k": "v"}, "a.b": "dotted"}
    df = make_single_document_df(
        spark,
        """ALLJOBDESCS2: int, allJobDescs: array<string>, tags: map<string, string>, `a.b`: string,
        pay: decimal(6, 2), allnormalizedjobtitles: int""",
        passthrough_fields
        | {"allJobDescs": ["d"], "pay": 1.5, "allnormalizedjobtitles": 2},
    )
    [row] = collect_rows(documents.drop_document_fields(df))
    assert row["esDocument"] == passthrough_fields | {
        "pay": Decimal("1.50"),
        "allnormalizedjobtitles": 2,
    }


def test_null_document_stays_null(spark):
    df = documents.drop_document_fields(records(spark, {"record_id": 1}))
    assert documents.attach_vector(df, F.array(F.lit(1.0))).first().esDocument is None


def test_attach_vector_overwrites_existing_vector(spark):
    df = make_single_document_df(
        spark, "resumeVector: array<float>, a: int", {"resumeVector": [1], "a": 2}
    )
    [row] = collect_rows(documents.attach_vector(df, F.array(F.lit(3.0))))
    assert row["esDocument"] == {"resumeVector": [3.0], "a": 2}


def test_flatten_rejects_document_with_version_field(spark):
    with pytest.raises(ValueError, match="version"):
        documents.flatten_documents(
            make_single_document_df(spark, "version: int", {"version": 2})
        )
