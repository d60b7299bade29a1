from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from docferry.llm import word_blocks
from docferry.llm.word_blocks import WordBlocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    lower_ascii,
    enumerate_texts,
    generate_text,
    split_words,
)


def test_block_stores_one_row_per_group_not_per_word(spark):
    tokenized = WordBlocks.of(
        make_text_df(spark, [(1, " ".join(map(str, range(20_000))))])
    )
    assert tokenized.rows.count() == tokenized.n_groups + 1 < 100
    assert tokenized.counts().count() == 20_000


def test_word_counts_and_lookups_are_exact_across_many_groups(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "_GROUP_BYTES", 1000)
    rows = enumerate_texts([*EDGE_CASE_TEXTS, "ONE one", generate_text(1, 60_000)])
    words_by_doc = {doc_id: split_words(lower_ascii(text)) for doc_id, text in rows}
    counts = Counter(word for words in words_by_doc.values() for word in words)
    tokenized = WordBlocks.of(make_text_df(spark, rows))
    assert tokenized.n_groups > 256
    counts_df = tokenized.counts()
    assert (
        dict(counts_df.select(F.col("word").cast("string"), "count").collect())
        == counts
    )

    result_df = tokenized.map(
        counts_df.filter("count > 1"),
        lambda _, matches: matches["count"].fill_null(1).to_numpy(),
        lambda tokens, starts, ids: {
            "doc_id": ids,
            "counts": np.split(tokens, starts[1:]),
        },
        "doc_id long, counts array<long>",
    )
    expected = {
        doc_id: [*map(counts.get, words), 0] for doc_id, words in words_by_doc.items()
    }
    assert dict(result_df.collect()) == expected
