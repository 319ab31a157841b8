"""Encoding with the vocabulary of lower-case words, against the tokenizer library."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from luxgrid.llm import jobs, word_pieces
from luxgrid.llm.text import table


@pytest.fixture(scope="module")
def words():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_odd_texts_and_an_empty_table(spark, odd_docs, no_docs, words):
    tokenizer = Tokenizer.from_file(words)
    run = lambda docs: docs.withColumn("ids", word_pieces.encode(spark, words)).withColumn("back", word_pieces.decode(spark, words, "ids")).collect()
    for r in run(odd_docs):
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.back) == expected(tokenizer, r.text)
    assert run(no_docs) == []
    nothing = spark.createDataFrame([(None,)], "ids binary")
    assert nothing.select(word_pieces.decode(spark, words, "ids")).first()[0] == ""


def test_documents(spark, folder, words):
    tokenizer = Tokenizer.from_file(words)
    texts = {r.doc_id: r.text for r in table(spark, folder, "documents").collect()}
    digest = lambda b: hashlib.sha256(b).hexdigest()
    for r in jobs.encoded_documents(spark, folder).collect():
        ids, back = expected(tokenizer, texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(back.encode()))


LETTERS = st.one_of(st.sampled_from(list("aabbll  tth'.!\n\t<|>") + ["<|endoftext|>", "<|startoftext|>", "Σ", "İ", "é", "ẞ"]), st.characters(codec="utf-8"))


def test_any_text_is_encoded_as_the_library_does(words):
    tokenizer, vocabulary = Tokenizer.from_file(words), word_pieces.Vocabulary(word_pieces.read_file(words))

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.lists(LETTERS, max_size=40).map("".join), max_size=4))
    def check(texts):
        found = [(np.frombuffer(ids, "<u4").tolist(), vocabulary.decode(ids)) for ids in vocabulary.encode(texts)]
        assert found == [expected(tokenizer, t) for t in texts]

    check()


def test_long_stretches_and_small_groups(words, monkeypatch):
    monkeypatch.setattr(word_pieces, "TOGETHER", 50)
    monkeypatch.setattr(word_pieces, "REMEMBERED", 20)
    tokenizer, vocabulary = Tokenizer.from_file(words), word_pieces.Vocabulary(word_pieces.read_file(words))
    texts = ["ab" * 20_000, "a" * 9_999, " " * 500_000, "\n" * 500_000, "the cat sat on the mat. " * 300, "word " * 5 + "x" * 100]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in vocabulary.encode(texts * 2)] == [expected(tokenizer, t)[0] for t in texts * 2]


def test_other_kinds_of_vocabulary_are_refused(vocabulary):
    with pytest.raises(ValueError):
        word_pieces.read_file(vocabulary)
