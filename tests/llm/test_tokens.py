"""Token counts and codec against the tokenizers library, on odd and random texts."""

import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from crewbrief.llm.token_codec import TokenCodec, encode_documents
from crewbrief.llm.token_counts import TokenCounter, count_tokens
from crewbrief.llm.word_bpe import WordBpe, word_bpe_path

PATH = word_bpe_path()
LIBRARY = Tokenizer.from_file(PATH)
BPE = WordBpe(PATH)
COUNTER, CODEC = TokenCounter(BPE), TokenCodec(BPE)
# Made up for the test: odd characters, special strings, long runs.
TEXTS = ["", " \n\t", "The thnd's eron, isn't it? 12345", "ΑΣ ΟΔΟΣ Σ", "été ÉTÉ İstanbul", "a<|endoftext|>b <|startoftext|><|x|>",
         "<|ENDOFTEXT|>", "x" * 3000, "abcabc" * 700, "日本語のテキスト 🙂🙂 \x1c\x85 z", "\u0000�", "!!??%% 3½²"]


def expected(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", TEXTS)
def test_texts_like_the_library(text):
    ids = CODEC.encode([text])[0]
    assert ids == expected(text)
    assert CODEC.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)
    assert COUNTER.text(text) == len(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aábcdeinorst hTE'’s1<|.\n"), max_size=60), max_size=4))
def test_random_texts_like_the_library(texts):
    ids = CODEC.encode(texts)
    assert ids == [expected(t) for t in texts]
    assert [COUNTER.text(t) for t in texts] == [len(i) for i in ids]


def test_null_empty_and_repeated_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Of the eron", "x"), (3, "Of the eron", "x"), (None, "it", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = sorted(map(tuple, count_tokens(docs, PATH, limit=2).collect()), key=str)
    n = len(expected("Of the eron"))
    assert counts == sorted([(1, 0, 0, False), (2, 0, 0, False), (3, 12, n, n > 2), (3, 12, n, n > 2), (None, 2, 1, False)], key=str)
    coded = {r.doc_id: (r.ids, r.decoded) for r in encode_documents(docs, PATH).collect()}
    assert coded[1] == coded[2] == ([], "")
    assert coded[3][0] == expected("Of the eron")
    assert encode_documents(docs.limit(0), PATH).count() == 0
