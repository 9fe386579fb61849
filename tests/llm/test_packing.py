from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledewire.llm.jobs import WORD_TOKENIZER
from ledewire.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_runs,
)
from ledewire.llm.tokenizing import load_encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    reference_token_ids,
    packed,
    generate_text,
)
from tests.support import fail_first_task_attempt, make_dataframe

VARIABLE_LENGTH_ROWS = [(n, "a " * n) for n in (63, 64)] + [
    (n, generate_text(n, n)) for n in range(50)
]


def pack_sequentially(lengths, capacity):
    """Bin-pack the pieces one at a time and return the sorted sequence lengths."""
    lengths = sorted(lengths, reverse=True)
    large = [length for length in lengths if 3 * length > capacity]
    sequence_lengths = []
    small = lengths[len(large) :]
    while large:
        sequence_lengths.append(large.pop(0))
        if paired_length := next(
            (length for length in large if sequence_lengths[-1] + length <= capacity), 0
        ):
            large.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in small:
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_planned_runs_match_sequential_packing(lengths):
    sequence_lengths = defaultdict(int)
    piece_counts = Counter()
    for run in plan_runs(Counter(lengths), 30):
        piece_counts[run.length] += run.sequences * run.each
        for sequence_id in range(run.first, run.first + run.sequences):
            assert sequence_lengths[sequence_id] == run.offset
            sequence_lengths[sequence_id] += run.each * run.length
    assert piece_counts == Counter(lengths) and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert sorted(sequence_lengths.values()) == pack_sequentially(lengths, 30)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + VARIABLE_LENGTH_ROWS, []], ids=["odd", "empty"]
)
def test_every_token_is_packed_exactly_once(spark, cluster_like, rows):
    encode = load_encoder(spark, tokenizer_file(WORD_TOKENIZER), end_id=1)
    result = pack_pieces(
        fail_first_task_attempt(
            split_into_pieces(make_documents(spark, rows), encode, 64)
        ),
        64,
    )
    pieces = result.collect()
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            packed(ids[start : start + 64]),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids((text for _, text in rows), 1)
        )
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(
        (*piece[:4], bytes(piece.ids)) for piece in pieces
    ) == to_multiset(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(result).collect()
    }
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    sequence_lengths = sorted(len(ids) // 4 for ids in sequences.values())
    assert sequence_lengths == pack_sequentially([piece.length for piece in pieces], 64)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            make_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            64,
        )
