import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.llm import queries
from docferry.llm.bpe import (
    SPLIT_PATTERN,
    MergeRules,
    Transducer,
    decode_stream,
    read_ranks,
    build_decode_table,
)
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    enumerate_texts,
    generate_text,
    read_rows,
    sha256,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE))


@pytest.fixture(scope="module")
def merges(ranks):
    return MergeRules(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_default_tokenizer(spark)


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encode_unsplit(ranks):
    return make_reference_encoder(ranks, r"[\s\S]+")


@settings(max_examples=600, deadline=None)
@given(
    text=st.text() | st.text("aet. -=0", max_size=80),
    capacity=st.sampled_from([1, 7, 10**6]),
)
def test_transducer_matches_reference_bpe(merges, encode_unsplit, text, capacity):
    assert list(Transducer(merges, capacity).run(text.encode())) == encode_unsplit(text)


@pytest.mark.parametrize(
    "text", ["a" * 5000, "-" * 5000, "0" * 5000, generate_text(1, 900)], ids=len
)
def test_transducer_emits_tokens_with_bounded_lookahead(
    ranks, merges, encode_unsplit, text
):
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    stream = iter(text.encode())
    tokens = []
    emitted_bytes = 0
    max_token_length = max(token_lengths.values())
    for token in Transducer(merges).run(stream):
        tokens.append(token)
        emitted_bytes += token_lengths[token]
        assert (
            len(text) - stream.__length_hint__() - emitted_bytes <= 2 * max_token_length
        )
    assert tokens == encode_unsplit(text)


def test_merge_rules_reject_invalid_vocabulary():
    with pytest.raises(ValueError, match="abc"):
        MergeRules(BYTE_RANKS | {b"abc": 256})
    with pytest.raises(ValueError, match="every byte"):
        MergeRules({b"a": 0})


def test_decode_stream_buffers_incomplete_utf8_sequences():
    chunks = [[byte] for byte in "a😀".encode()] + [[0xE6], [-1, 999], [0xC3]]
    decoded = list(decode_stream(chunks, build_decode_table(BYTE_RANKS)))
    assert decoded == ["a", "", "", "", "😀", "", "���", "", "�"]


def test_edge_case_rows_round_trip(spark, ranks, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "it's <|endoftext|> I'LL  \n\n 12345", "😀é" * 40_000]
    rows = [*enumerate_texts(texts), (None, "twice"), (None, "twice")]
    encoded_df = tokenizer.encode(
        with_clashing_columns(make_text_df(spark, rows), "token_ids")
    )
    actual = encoded_df.select(
        "token_ids", tokenizer.decode(encoded_df.token_ids)
    ).collect()
    encode = make_reference_encoder(ranks)
    assert [tuple(row) for row in actual] == [
        (encode(text or ""), text or "") for _, text in rows
    ]


def test_decode_handles_null_arrays_and_null_ids(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [(None,), ([None, 64],), ([],)], "ids array<int>"
    ).coalesce(1)
    assert [
        row[0] for row in ids_df.select(tokenizer.decode(ids_df.ids)).collect()
    ] == ["", "�a", ""]


def test_encode_handles_empty_input(spark, tokenizer):
    assert tokenizer.encode(make_text_df(spark, [])).collect() == []


def test_round_trip_query_matches_tiktoken(spark, datasets, ranks):
    encode = make_reference_encoder(ranks)
    actual = collect_by_key(
        queries.token_round_trip(spark, datasets["sf0.01"]), "doc_id"
    )
    for doc in read_rows(datasets["sf0.01"], "documents"):
        ids = encode(doc["text"])
        expected = (
            doc["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(doc["text"]),
        )
        assert tuple(actual[doc["doc_id"]].values()) == expected
