"""Data skew tests in which one duplicated row, including its id, dominates the table.

Results must stay complete, and no single task should receive all the duplicates.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledewire.llm import byte_bpe, language_model, sharding, vector_search
from ledewire.llm.blocks import bundle_repeats, unbundle
from ledewire.llm.jobs import WORD_TOKENIZER
from ledewire.llm.token_store import read_token_store, write_token_store
from ledewire.llm.tokenizing import load_encoder, tokenizer_file
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    reference_token_ids,
    packed,
    generate_text,
)
from tests.llm.test_byte_bpe import assert_matches_reference_tokenizer
from tests.llm.test_sharding import check_shards_and_get_sizes
from tests.llm.test_vector_search import (
    brute_force_search,
    make_clustered_vectors,
    search,
)
from tests.support import assert_rows_equal, capture_return_values

REPEATS = 400


@pytest.fixture(params=[7, None], ids=["one id", "null id"])
def rows(request):
    return [(request.param, generate_text(0, 30))] * REPEATS + [
        (n, generate_text(n, 30)) for n in range(40)
    ]


def test_bundling_round_trip_preserves_all_rows(spark, cluster_like, rows):
    rows = rows + [(None, None)] * 90
    docs = make_documents(spark, rows).select("doc_id", "text")
    bundles = bundle_repeats(docs, block_bytes=2000, per_bundle=150)
    assert sorted(row.copies for row in bundles.collect()) == [1] * 40 + [
        90,
        100,
        150,
        150,
    ]
    assert to_multiset(unbundle(bundles).drop("bundle")) == to_multiset(rows)


def test_language_scores_do_not_depend_on_bundling(spark, monkeypatch, rows):
    bundles = capture_return_values(monkeypatch, language_model, "bundle_repeats")
    docs = make_documents(spark, rows)
    bundled_scores = language_model.score_language(docs, F.lit(True), block_bytes=5000)
    assert_rows_equal(bundled_scores, language_model.score_language(docs, F.lit(True)))
    assert [df.count() for df in bundles] == [41, len(rows)]


def test_token_store_splits_duplicates_across_tasks(
    spark, cluster_like, tmp_path, rows
):
    encode = load_encoder(spark, tokenizer_file(WORD_TOKENIZER), end_id=2)
    write_token_store(make_documents(spark, rows).repartition(5), str(tmp_path), encode)
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    expected = zip(doc_ids, map(packed, reference_token_ids(texts, 2)))
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in stored) == to_multiset(
        expected
    )
    assert [row.doc_id for row in stored] == sorted(
        doc_ids, key=lambda id: (id is not None, id or 0)
    )
    assert np.diff([row.start for row in stored]).tolist() == [
        row.n_tokens for row in stored[:-1]
    ]
    index = spark.read.parquet(f"{tmp_path}/index")
    assert index.agg(F.max("n_docs")).first()[0] < REPEATS * 0.6


def test_slot_assignment_splits_duplicates_across_blocks(
    spark, cluster_like, monkeypatch, rows
):
    blocks = capture_return_values(monkeypatch, sharding, "into_blocks")
    check_shards_and_get_sizes(make_documents(spark, rows), 4)
    assert (
        blocks[0].groupBy("block").count().agg(F.max("count")).first()[0] < REPEATS / 2
    )


def test_long_duplicates_are_encoded_in_bundles(spark, monkeypatch, rows):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 30 * len(rows[0][1].encode()))
    bundles = capture_return_values(monkeypatch, byte_bpe, "_split_in_chunks")
    assert_matches_reference_tokenizer(spark, rows, chunk_chars=50, overlap=20)
    assert bundles[0].agg(F.max("copies")).first()[0] == 30


def test_duplicate_vectors_are_distributed_across_tiles(spark, monkeypatch):
    solve_tile = vector_search._solve_tile

    def solve_tile_with_size_limit(queries, tile, k):
        if len(tile) > 100:
            raise MemoryError(f"a tile of {len(tile)} rows")
        return solve_tile(queries, tile, k)

    monkeypatch.setattr(vector_search, "_solve_tile", solve_tile_with_size_limit)
    queries = make_clustered_vectors(20, 100)
    data = queries + [(99, [900] * 6)] * REPEATS
    assert search(spark, queries, data, k=3, rows_per_task=50) == brute_force_search(
        queries, data, 3
    )
