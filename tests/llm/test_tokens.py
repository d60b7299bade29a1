import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from docferry.llm.frames import blocks
from docferry.llm.tokens import BY_SPACE_AND_PUNCTUATION, Tokens, hash_ngrams
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("ab é\n\t\x0b ", max_size=20), max_size=6)


@given(TEXTS, st.integers(0, 2))
def test_tokens_match_reference_word_split(texts, offset):
    tokens = Tokens(pa.array(texts, pa.binary())[offset:])
    decoded = [
        word.decode() for word in tokens.vocabulary.take(tokens.codes).to_pylist()
    ]
    expected = [
        (row, word)
        for row, text in enumerate(texts[offset:])
        for word in split_words(text)
    ]
    assert list(zip(tokens.row, decoded)) == expected


def test_punctuation_can_be_split_from_words():
    tokens = Tokens(pa.array(["héllo,,, b2|c"], pa.binary()), BY_SPACE_AND_PUNCTUATION)
    assert tokens.vocabulary.cast(pa.string()).to_pylist() == [
        "héllo",
        ",,,",
        "b2",
        "|",
        "c",
    ]


@given(
    st.lists(st.sampled_from([2**63 + 5, 2**40 + 11]), max_size=60), st.integers(1, 9)
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(values, n):
    ngrams = [tuple(values[i : i + n]) for i in range(len(values) - n + 1)]
    hashes = hash_ngrams(np.array(values, np.uint64), n).tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@given(TEXTS, st.integers(1, 30))
def test_blocks_partition_texts_by_target_size(texts, target_bytes):
    text_blocks = [
        texts[row_slice]
        for row_slice in blocks(pa.array(texts, pa.binary()), target_bytes)
    ]
    assert sum(text_blocks, []) == texts
    assert all(
        len("".join(block[:-1]).encode()) < target_bytes for block in text_blocks
    )
