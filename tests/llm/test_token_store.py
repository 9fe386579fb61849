import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from ledewire.llm.addressable_codes import AddressableCodes
from ledewire.llm.jobs import WORD_TOKENIZER
from ledewire.llm.token_store import (
    open_token_file,
    read_token_store,
    tokens_at,
    write_token_store,
)
from ledewire.llm.tokenizing import LETTERS, load_encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    reference_token_ids,
    packed,
    generate_text,
)
from tests.support import make_dataframe


@pytest.fixture(scope="module")
def encode(spark):
    return load_encoder(spark, tokenizer_file(WORD_TOKENIZER), end_id=2)


def assert_round_trip(ids):
    sections = AddressableCodes.encode(ids).sections()
    codes = AddressableCodes.from_sections(
        [pa.py_buffer(section.tobytes()) for section in sections]
    )
    positions = np.random.default_rng(0).permutation(len(ids))
    assert np.array_equal(codes.decode(), ids) and np.array_equal(
        codes.take(positions), ids[positions]
    )
    return codes


@given(st.lists(st.integers(0, 2**32 - 1), max_size=600))
def test_codes_round_trip_arbitrary_ids(ids):
    assert_round_trip(np.array(ids, np.uint32))


def test_frequent_ids_use_one_byte_and_rare_ids_use_more_levels():
    ids = np.random.default_rng(0).permutation(
        np.append(np.arange(70_000), [999_999] * 300_000)
    )
    codes = assert_round_trip(ids.astype(np.uint32))
    assert [len(level.chunks) for level in codes.levels] == [
        370_000,
        70_001 - 256,
        70_001 - 2**16,
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(spark, name):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    encode = load_encoder(spark, tokenizer_file(name), end_id=2)
    expected = list(map(packed, reference_token_ids(texts, 2, name)))
    assert encode(pa.array(texts)).to_pylist() == expected
    assert encode(pa.array(texts[::-1])).to_pylist() == expected[::-1]


def test_encoder_matches_reference_on_case_and_trailing_punctuation(encode):
    fragments = [
        *".,!?:;'^1 \u0301\xa0İΣ",
        "'S",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ] * 4
    fragments += [*LETTERS, *" " * 60]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(5000)
    ]
    assert encode(pa.array(texts)).to_pylist() == list(
        map(packed, reference_token_ids(texts, 2))
    )
    assert encode(pa.array(["", " "])).to_pylist() == [packed([2])] * 2


def test_store_supports_ordered_reads_and_random_access(
    spark, cluster_like, encode, tmp_path
):
    rows = EDGE_CASE_ROWS + [
        (100 - seed, generate_text(seed, 40)) for seed in range(40)
    ]
    store_dir = str(tmp_path / "a store")
    write_token_store(
        make_documents(spark, rows), store_dir, encode, tokens_per_file=300
    )
    stored = read_token_store(spark, store_dir).orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in stored) == to_multiset(
        zip(doc_ids, map(packed, reference_token_ids(texts, 2)))
    )
    assert [row.doc_id for row in stored] == sorted(
        doc_ids, key=lambda id: (id is not None, id or 0)
    )
    end_offsets = np.cumsum([row.n_tokens for row in stored])
    assert [row.start for row in stored] == [0, *end_offsets[:-1]]

    sequence = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    valid_positions = [0, 0, len(sequence) - 1, *range(1, len(sequence), 97)]
    positions_df = make_dataframe(
        spark, zip([*valid_positions, -1, len(sequence), None]), "position long"
    )
    assert to_multiset(tokens_at(positions_df, store_dir)) == to_multiset(
        zip(valid_positions, sequence[valid_positions].tolist())
    )


def test_store_ignores_orphan_files_from_failed_task_attempts(spark, encode, tmp_path):
    def flaky_encode(texts):
        if TaskContext.get().attemptNumber() == 0 and texts[-1].as_py() == "last":
            raise OSError("executor lost")
        return encode(texts)

    rows = [(seed, generate_text(seed, 40)) for seed in range(30)] + [(99, "last")]
    write_token_store(
        make_documents(spark, rows), str(tmp_path), flaky_encode, tokens_per_file=50
    )
    assert (
        len(list(tmp_path.glob("*.dac")))
        > spark.read.parquet(f"{tmp_path}/index").count()
    )
    assert read_token_store(spark, str(tmp_path)).count() == len(rows)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, encode, tmp_path):
    write_token_store(make_documents(spark, []), str(tmp_path), encode)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, []), str(tmp_path), encode)


def test_rejects_invalid_token_file(tmp_path):
    (tmp_path / "other.dac").write_bytes(b"something else entirely")
    with pytest.raises(ValueError, match="not a token file"):
        open_token_file((tmp_path / "other.dac").as_uri())
