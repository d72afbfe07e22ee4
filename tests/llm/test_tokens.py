"""BPE ids, decoded texts and token counts against the tokenizers library."""

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from saleslake.llm import textcells
from saleslake.llm.bpe import decode, encode, load_bpe
from saleslake.llm.token_counts import count_tokens

# Made-up text with letters, numbers, spaces and marks of many kinds.
MARKS = "abcdeéßñstrevl  \n\t\r'.,!<|>0123½²٣ⅷΣİ́　 \x1c\x85中文あ\U0001f600_-​\x00"


def texts():
    draw = random.Random(5)
    made = ["".join(draw.choice(MARKS) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    return [None, "", " ", "a" * 33, "<|endoftext|>", "a <|endoftext|> b<|startoftext|>", "don't I'LL we'll",
            "word " * 40_000, "x" * 50_000, " " * 5000, *made]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts())], "doc_id long, text string, n_bytes string")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_and_decoded_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode(docs, path)
    got = {r.doc_id: list(r.token_ids) for r in tokens.collect()}
    lib = library("byte_bpe_50k.json")
    want = [e.ids for e in lib.encode_batch([t or "" for t in texts()], add_special_tokens=False)]
    assert [got[i] for i in range(len(want))] == want
    back = {r.doc_id: r.decoded for r in decode(tokens, path).collect()}
    assert [back[i] for i in range(len(want))] == [t or "" for t in texts()]


def test_encoding_takes_no_python_call_for_each_word():
    bpe = load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), speculate=False)
    bpe.encode(["a"])
    text, events = " ".join(f"w{i}," for i in range(20_000)), []
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        bpe.encode([text])
    finally:
        sys.setprofile(None)
    assert len(events) < 20_000


def test_texts_beside_each_other_share_no_pretoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    beside = ["it'", "s so", "we'l", "l", "", "a ", "b", "c  ", " d", "e\u3000", "\u3000f", "'", "ve",
              "<|endoftext|>'", "t"]
    ids, ends = load_bpe(path).encode(beside)
    assert [p.tolist() for p in np.split(ids, ends[:-1])] == [
        e.ids for e in library("byte_bpe_50k.json").encode_batch(beside, add_special_tokens=False)]


def test_decoding_ids_that_cut_characters(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = library("byte_bpe_50k.json").encode("\U0001f600", add_special_tokens=False).ids[:1]
    rows = decode(spark.createDataFrame([(1, ids), (2, None), (3, [])], "doc_id long, token_ids array<int>"), path)
    assert {r.doc_id: r.decoded for r in rows.collect()} == {
        1: library("byte_bpe_50k.json").decode(ids, skip_special_tokens=False), 2: None, 3: ""}


def test_counts(docs):
    got = {r.doc_id: (r.n_bytes, r.n_tokens)
           for r in count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()}
    encoded = library("word_bpe_49k.json").encode_batch([t or "" for t in texts()], add_special_tokens=False)
    assert got == {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(texts(), encoded))}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert encode(empty, f"{folder}/byte_bpe_50k.json").count() == 0
    assert count_tokens(empty, f"{folder}/word_bpe_49k.json").count() == 0


def test_arrow_memory_is_given_back_after_each_batch(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(len(seen))

    seen = []
    monkeypatch.setattr(textcells.pa, "default_memory_pool", Pool)
    batches = [pa.RecordBatch.from_pydict({"text": texts}) for texts in (["a", None], ["b"])]
    for _, texts in textcells.text_slices(batches, "text"):
        seen.append(texts)
    assert seen == [["a", ""], ["b"]] and released == [1, 2]
