"""Token ids and counts equal those of the tokenizers library."""

from __future__ import annotations

import os
import random
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskpulse.llm.tokens import encode, load_vocabulary, token_count, token_ids
from tests.llm.rows import DOCS, odd_documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)


def expected(text: str) -> list[int]:
    return LIBRARY.encode(text, add_special_tokens=False).ids


PIECES = st.one_of(
    st.text(max_size=12),
    st.sampled_from(["  ", "\n\n", " \n ", " ", " x", "\t", " '", "'s", "<|endoftext|>", " 123", "word ", " word", "\x85", "\x1c"]),
)


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=40).map("".join))
def test_short_chunks_give_the_same_ids(text):
    assert encode(text, load_vocabulary(PATH), chunk=17, overlap=3).tolist() == expected(text)


def test_long_texts():
    for text in (prose(1, 40_000), "a" * 120_000, " " * 120_000, "ab " * 60_000, "é\n" * 60_000, "中" * 60_000, "中文，字。" * 30_000, "7,5;" * 40_000):
        assert encode(text, load_vocabulary(PATH)).tolist() == expected(text)


def test_time_follows_length_without_white_space():
    text, vocabulary = "".join(random.Random(1).choices("天地玄黄宇宙洪荒日月盈昃，。", k=1_000_000)), load_vocabulary(PATH)
    start = time.process_time()
    whole = vocabulary.encoding.encode_to_numpy(text, allowed_special="all")
    middle = time.process_time()
    assert (encode(text, vocabulary) == whole).all()
    assert time.process_time() - middle < 5 * (middle - start) + 1


def test_counts_and_ids_of_a_table(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, DOCS)
    found = docs.select("doc_id", "text", token_count(docs.text, PATH).alias("n"), token_ids(docs.text, PATH, 0).alias("ids")).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = expected(row.text or "")
        assert row.n == len(ids)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert docs.select(token_count(docs.text, PATH)).collect() == []
