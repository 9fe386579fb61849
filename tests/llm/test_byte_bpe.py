import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledewire.llm import byte_bpe
from ledewire.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from ledewire.llm.jobs import BYTE_RANKS
from ledewire.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents, packed
from tests.support import make_dataframe

# Fragments whose pre-tokenization depends on chunk boundaries.
FRAGMENTS = [*"'ll ' l 's a word 1234567 ?! 漢 😀".split(), " ", "   ", "\n", "\x85"]
TRICKY_ROWS = [
    (n, "".join(random.Random(n).choices(FRAGMENTS, k=n))) for n in range(100, 200)
]


def assert_matches_reference_tokenizer(spark, rows, pattern=SPLIT_PATTERN, **options):
    vocabulary = load_vocabulary(tokenizer_file(BYTE_RANKS), pattern)
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), packed(ids), (text or "").encode()))
    encoded = encode_texts(make_documents(spark, rows), vocabulary, **options)
    assert to_multiset(
        encoded.withColumn("decoded", decode_ids(F.col("ids"), vocabulary))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + EDGE_CASE_ROWS[-2:], []], ids=["odd", "empty"]
)
def test_edge_case_rows_round_trip(spark, rows):
    assert_matches_reference_tokenizer(spark, rows, chunk_chars=300)


@pytest.mark.parametrize("chunk_chars, overlap", [(7, 0), (16, 5), (50, 20)])
def test_chunk_boundaries_do_not_change_token_ids(spark, chunk_chars, overlap):
    assert_matches_reference_tokenizer(
        spark, TRICKY_ROWS, chunk_chars=chunk_chars, overlap=overlap
    )


def test_small_slice_and_cache_sizes_do_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 2000)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PRE_TOKENS", 5)
    assert_matches_reference_tokenizer(spark, TRICKY_ROWS + EDGE_CASE_ROWS[:8])


def test_matches_reference_when_chunks_never_resynchronise(spark):
    three_digit_pattern = SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")
    rows = [(1, "x" + "1234567" * 60)]
    assert_matches_reference_tokenizer(
        spark, rows, three_digit_pattern, chunk_chars=30, overlap=12
    )


def test_decoding_returns_raw_bytes_or_null(spark):
    vocabulary = load_vocabulary(tokenizer_file(BYTE_RANKS))
    inputs = [packed([vocabulary.ranks[b"\xf0"]]), b"", None, packed([0, 2**32 - 1])]
    decoded = make_dataframe(spark, zip(inputs), "ids binary").select(
        decode_ids(F.col("ids"), vocabulary)
    )
    assert [value for (value,) in decoded.collect()] == [b"\xf0", b"", None, None]
