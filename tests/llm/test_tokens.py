"""Tokenising equals the public library's result, and decoding gives the text back."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import bpe

RANKS = bpe.read_ranks()
OWN = bpe.Transducer(bpe.parse_ranks(RANKS), max_states=500, max_pieces=50)  # full tables must not change a result
PUBLIC = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(RANKS), special_tokens={})
TEXT = st.text(st.one_of(st.sampled_from("aeinst '\n\t  the<|²½ªſǅ\x1c\x85\xa0 "), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=400, deadline=None)
@given(TEXT)
def test_same_ids_as_the_public_library(text):
    assert OWN.encode(text) == PUBLIC.encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(TEXT, st.integers(1, 5))
def test_stream_gives_whole_characters(text, size):
    data, stream = text.encode(), bpe.Utf8Stream()
    parts = [stream.feed(data[i:i + size]) for i in range(0, len(data), size)]
    assert "".join(parts) + stream.close() == text


def test_documents(spark):
    docs = spark.createDataFrame([(1, "word " * 30_000, "x"), (2, None, "y"), (2, None, "y"), (None, "", None), (3, "<|endoftext|> é", "z")],
                                 "doc_id long, text string, token_ids string")
    out = bpe.decode_documents(bpe.encode_documents(docs, RANKS), RANKS).collect()
    assert len(out) == 5 and sorted((r.text or "") == r.decoded for r in out) == [True] * 5
    assert {r.doc_id: len(r.token_ids) // 4 for r in out}[2] == 0
    assert sorted(map(str, bpe.round_trip(docs, RANKS).collect())) == sorted(map(str, out))
    assert bpe.encode_documents(docs.limit(0), RANKS).count() == 0


def test_path_or_folder():
    folder = os.environ["TOKENIZER_DIR"]
    assert bpe.read_ranks(folder) == bpe.read_ranks(os.path.join(folder, bpe.RANKS_FILE))
    with pytest.raises(FileNotFoundError):
        bpe.read_ranks("/no/such/file")
