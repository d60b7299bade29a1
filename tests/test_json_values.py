"""Fuzz test comparing the strict JSON parser with Python's on randomly mutated input."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from docferry.operators.json_values import with_typed_json_value
from tests.helpers import collect_by_key

JSON_FRAGMENTS = [
    *"{}[],:\"\\ 0-.e'\t",
    "null",
    "true",
    '""',
    "[]",
    "{}",
    "7",
    '"x"',
    "NaN",
    "",
]
INJECTION_SUFFIXES = [
    '],"end":true}',
    '],"x":[2',
    ',"value":null',
    '},"x":{"value":null',
    "}}",
]
PYTHON_TYPES = {
    "string": (str,),
    "long": (int,),
    "double": (int, float),
    "boolean": (bool,),
}
SAMPLES = {
    "struct<n: bigint, d: struct<s: string, l: array<string>, r: array<struct<b: boolean>>>>": (
        '{"n":1,"d":{"s":"2","l":["3",null],"r":[{"b":true},null]},"u":[4]}'
    ),
    "array<array<double>>": "[[1.5,-2],null,[]]",
}


def mutate_text(text, rng):
    for _ in range(rng.randint(1, 2)):
        start = rng.randint(0, len(text))
        text = (
            text[:start]
            + rng.choice(JSON_FRAGMENTS)
            + text[start + rng.choice([0, 1, 1, 3, 4]) :]
        )
    return text


def typed(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StructType) and isinstance(value, dict):
        return {
            field.name: typed(value.get(field.name), field.dataType) for field in dtype
        }
    if isinstance(dtype, ArrayType) and isinstance(value, list):
        return [typed(item, dtype.elementType) for item in value]
    if type(value) in PYTHON_TYPES.get(dtype.typeName(), ()):
        return value
    raise ValueError(value)


def reference_parse(text, dtype):
    try:
        return typed(json.loads(text, parse_constant=int), dtype)
    except ValueError:
        return None


@pytest.mark.parametrize("type_name", SAMPLES)
def test_strict_parser_matches_reference_on_mutated_json(spark, type_name):
    rng = random.Random(0)
    dtype = DataType.fromDDL(type_name)
    texts = sorted({mutate_text(SAMPLES[type_name], rng) for _ in range(20_000)})
    texts = sorted(
        {*texts, *(SAMPLES[type_name] + suffix for suffix in INJECTION_SUFFIXES)}
    )
    df = spark.createDataFrame(pa.table({"text": texts}))
    actual = collect_by_key(
        with_typed_json_value(df, "value", F.col("text"), dtype), "text"
    )

    expected = {text: reference_parse(text, dtype) for text in texts}
    assert sum(value is not None for value in expected.values()) > 100
    assert [text for text in texts if actual[text]["value"] != expected[text]] == []
