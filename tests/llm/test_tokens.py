import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words
from weightbook.llm.tokens import (
    hash_ngrams,
    tokenize_normalized,
    rolling_hashes,
    iter_text_chunks,
    tokenize,
)

TEXTS = st.lists(st.text("ab \n\t\x0b\x00é語\xa0", max_size=40), min_size=1, max_size=6)


def decode_tokens(tokens) -> list[list[str]]:
    all_words = [
        tokens.data[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    return [
        all_words[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None)
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    tokens = tokenize(pa.array(["skipped", *texts])[1:])
    assert decode_tokens(tokens) == [words(text) for text in texts]
    all_words = [word for text in texts for word in words(text)]
    assert (
        len(set(zip(all_words, tokens.hashes())))
        == len(set(all_words))
        == len(set(tokens.hashes()))
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngrams_do_not_cross_document_boundaries(texts, n):
    tokens = tokenize(pa.array(texts))
    hashes, _ = hash_ngrams(tokens.hashes(), tokens.bounds, n)
    expected = [
        ngram
        for doc_words in decode_tokens(tokens)
        for ngram in zip(*(doc_words[i:] for i in range(n)))
    ]
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(tokenize(pa.array(variants)).hashes())) == 100


def test_tokenize_normalized_ignores_case_and_punctuation():
    tokens = tokenize_normalized(pa.array(["«ÉTÉ»—it’s\xa0OK!", "", "日本語。x"]))
    assert decode_tokens(tokens) == [
        ["été", "it", "s", "ok"],
        [],
        ["日", "本", "語", "x"],
    ]
    assert tokens.char_offsets(0, tokens.starts[:4]).tolist() == [1, 6, 9, 11]


def test_rolling_hashes_are_position_independent():
    hashes = rolling_hashes(np.frombuffer(b"abcXabc", np.uint8), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4


def test_chunking_never_splits_a_text():
    chunks = iter_text_chunks(
        pa.array(["aa", None, "b" * 20, "cc", "dd", "ee"]), limit=4
    )
    assert [(offset, chunk.to_pylist()) for offset, chunk in chunks] == [
        (0, ["aa", ""]),
        (2, ["b" * 20]),
        (3, ["cc", "dd"]),
        (5, ["ee"]),
    ]
