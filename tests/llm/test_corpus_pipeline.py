import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docferry.llm.queries import load_default_tokenizer
from docferry.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    enumerate_texts,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(1, 30)

# The toxic text and the password are synthetic test data.
TEXTS = {
    1: generate_text(11, 200),
    2: generate_text(11, 200).upper(),
    3: "you stupid idiot, " + generate_text(12, 20),
    4: f"{generate_text(13, 900)} {BENCHMARK_ITEM} {generate_text(14, 900)}",
    5: f"{generate_text(15, 60)} password = 'hunter22' é",
    6: None,
    7: "",
}


def documents(spark, rows):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return make_text_df(spark, rows).withColumns(metadata_columns)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, list(TEXTS.items())).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_text_df(spark, [(0, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    labels_df = spark.createDataFrame([(1, 0), (4, None)], "doc_id long, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = result_df.select(
        "doc_id", load_default_tokenizer(spark).decode(result_df.token_ids)
    )
    redacted_text = TEXTS[5].replace("hunter22", "[SECRET]")
    assert sorted(map(tuple, decoded_df.collect())) == [
        (1, TEXTS[1]),
        (5, redacted_text),
        (6, ""),
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in result_df.collect()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_clean_edge_case_rows(spark, data_dir, name, stage):
    rows = [*enumerate_texts(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    clashing_columns = (
        "score",
        "predicted",
        "label",
        "document",
        "row",
        "secrets",
        "token_ids",
    )
    docs_df = with_clashing_columns(documents(spark, rows), *clashing_columns)
    result_df = stage(spark, docs_df, data_dir)
    actual = result_df.collect()
    assert len(actual) == len(rows) - 3 * (name == "simhash_near_dedup")
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes and set(actual) <= set(
            docs_df.collect()
        )


def test_invalid_utf8_bytes_become_replacement_characters(spark, data_dir):
    """The input text is intentionally corrupted."""
    docs_df = documents(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a\xff b").cast("string")
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
    assert (
        docs_df.select(load_default_tokenizer(spark).decode(docs_df.token_ids)).first()[
            0
        ]
        == "a\ufffd b"
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    docs_df = documents(spark, [])
    assert all(
        stage(spark, docs_df, data_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
