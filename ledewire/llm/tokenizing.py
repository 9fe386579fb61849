"""Tokenization using a ``tokenizers`` file. Token ids are serialized as little-endian uint32."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledewire.llm.arrays import join_rows
from ledewire.llm.texts import slice_by_bytes, split_words

ID_TYPE, ID_BYTES = "<u4", 4
REMEMBERED_WORDS = 340_000
LONGEST_REMEMBERED_WORD = 40
WORDS_PER_CALL = 256
# Each distinct word is looked up once per slice, so larger slices encode more efficiently.
ENCODED_SLICE_BYTES = 2 * 2**20
# Separates words in a batched tokenizer call, marking where each word's ids end.
WORD_DELIMITER = "^"
_PROBE = "It's 12 o'clock,\n\tand  naïve Words-end... ^ here "
# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
MARKS = ".,!?:;"
_PLAIN_PROBE = ["Words,", "NAÏVE.", "café!?", "So...", "x:", "Y;", LETTERS + MARKS]

Encoder = Callable[[pa.Array], pa.Array]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 bytes."""
    return np.array(ids, ID_TYPE).tobytes()


def load_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Return an executor-side function that encodes each text to token ids and appends ``end_id``.

    No other special tokens are added. Only the driver needs the file. If the tokenizer drops
    whitespace, each distinct word is encoded once and the ids are concatenated per text, which is
    several times faster. If it is also case-insensitive and splits off punctuation, "Word," and
    "word" share a lookup. Any other tokenizer receives the full texts unchanged.
    """
    definition = Path(path).read_text(encoding="utf-8")
    driver_tokenizer = Tokenizer.from_str(definition)
    encode_by_word = _drops_white_space(driver_tokenizer)
    look_up = _look_up_by_stem if _sees_only_stems(driver_tokenizer) else _look_up_ids
    # Python workers retain broadcast values across tasks, so the word cache is reused too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": definition, "known": {}}
    )
    eos = pack_ids([end_id])

    def encode(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        tokenizer = state["tokenizer"]
        if encode_by_word:
            word_batches = map(split_words, slice_by_bytes(texts, ENCODED_SLICE_BYTES))
            chunks = [
                join_rows(
                    look_up(tokenizer, state["known"], vocabulary).take(codes), offsets
                )
                for vocabulary, codes, offsets in word_batches
            ]
        else:
            packed_ids = [pack_ids(_ids(tokenizer, text)) for text in texts.to_pylist()]
            chunks = [pa.array(packed_ids, pa.binary())]
        return pa.concat_arrays(
            [pc.binary_join_element_wise(chunk, eos, b"") for chunk in chunks]
        )

    return encode


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    per_word_ids = [token for word in _PROBE.split() for token in _ids(tokenizer, word)]
    return (
        _ids(tokenizer, _PROBE) == per_word_ids
        and len(_ids(tokenizer, WORD_DELIMITER)) == 1
    )


def _sees_only_stems(tokenizer: Tokenizer) -> bool:
    if not _drops_white_space(tokenizer):
        return False
    expected_ids = [pack_ids(_ids(tokenizer, word)) for word in _PLAIN_PROBE]
    return (
        _look_up_by_stem(tokenizer, {}, pa.array(_PLAIN_PROBE)).to_pylist()
        == expected_ids
    )


def _look_up_by_stem(
    tokenizer: Tokenizer, known: dict[str, bytes], words: pa.Array
) -> pa.Array:
    """Return each word's ids, encoding plain words as a lowercased stem plus punctuation."""
    is_plain = pc.match_substring_regex(words, f"^[{LETTERS}]+[{MARKS}]*$")
    stems = pc.if_else(is_plain, pc.ascii_lower(pc.ascii_rtrim(words, MARKS)), words)
    punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), "")
    encoded = pa.concat_arrays([stems, punctuation]).dictionary_encode()
    ids = _look_up_ids(tokenizer, known, encoded.dictionary).take(encoded.indices)
    return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")


def _look_up_ids(
    tokenizer: Tokenizer, known: dict[str, bytes], words: pa.Array
) -> pa.Array:
    """Return each word's ids from the bounded ``known`` cache, encoding and caching misses."""
    strings = words.to_numpy(zero_copy_only=False)
    ids = list(map(known.get, strings))
    cache_misses = [idx for idx, word_ids in enumerate(ids) if word_ids is None]
    for idx, word_ids in zip(
        cache_misses, _encode_words(tokenizer, strings[cache_misses])
    ):
        ids[idx] = word_ids
        if (
            len(known) < REMEMBERED_WORDS
            and len(strings[idx]) <= LONGEST_REMEMBERED_WORD
        ):
            known[strings[idx]] = word_ids
    return pa.array(ids, pa.binary())


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> Iterator[bytes]:
    """Encode words in batches, falling back to per-word calls if a word contains the delimiter."""
    (delimiter_id,) = _ids(tokenizer, WORD_DELIMITER)
    for batch in batched(words, WORDS_PER_CALL):
        ids = np.array(_ids(tokenizer, f" {WORD_DELIMITER} ".join(batch)), ID_TYPE)
        boundaries = [-1, *np.flatnonzero(ids == delimiter_id).tolist(), len(ids)]
        if len(boundaries) == len(batch) + 1:
            packed_ids = ids.tobytes()
            for prev_end, end in pairwise(boundaries):
                yield packed_ids[ID_BYTES * (prev_end + 1) : ID_BYTES * end]
        else:
            yield from (pack_ids(_ids(tokenizer, word)) for word in batch)
