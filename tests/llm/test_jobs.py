"""Tests for the built-in jobs and the corpus pipeline, run against the sample tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from ledewire.llm import cli, jobs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    reference_token_ids,
    split_lowercase_words,
    packed,
)
from tests.llm.test_classifiers import BASE_COUNTS, plain_counts
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import assert_rows_equal, read_records, sample_dir


@pytest.fixture(scope="module")
def folder():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_records(folder, "documents")
        )
    )


@pytest.fixture(scope="module")
def marks(folder):
    return {row["doc_id"]: row for row in read_records(folder, "labels")}


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_top_neighbours_match_reference_sql(spark, folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
        expected = pa.table(conn.sql(jobs.TOP_NEIGHBOURS_SQL))
    assert_rows_equal(jobs.top_neighbours(spark, folder), expected)


def test_language_scores_train_on_six_of_seven_folds(spark, folder, texts):
    token_counts = {
        doc_id: len(split_lowercase_words(text)) + 1 for doc_id, text in texts.items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if fold(doc_id, 7) != 2
    )
    result = jobs.language_scores(spark, folder)
    assert to_multiset(
        result.select("doc_id", "held_out", "n_tokens", "train_tokens")
    ) == to_multiset(
        (doc_id, fold(doc_id, 7) == 2, count, train_tokens)
        for doc_id, count in token_counts.items()
    )


def test_token_jobs_match_reference_tokenizer(spark, folder, texts):
    token_ids = reference_token_ids(texts.values(), 2)
    sizes = list(map(len, token_ids))
    checksums = (zlib.crc32(packed(ids)) for ids in token_ids)
    expected = zip(texts, accumulate(sizes, initial=0), sizes, checksums)
    assert to_multiset(jobs.stored_tokens(spark, folder)) == to_multiset(expected)

    sequence_lengths = (
        jobs.packed_pieces(spark, folder).groupBy("sequence_id").sum("length").collect()
    )
    assert (
        sum(length for _, length in sequence_lengths) == sum(sizes)
        and max(length for _, length in sequence_lengths) <= 4096
    )
    assert len(sequence_lengths) <= sum(sizes) / 4096 + 2


def test_byte_tokens_decode_to_original_text(spark, folder, texts):
    digests = jobs.byte_token_digests(spark, folder).select("doc_id", "decoded_sha256")
    assert dict(digests.collect()) == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_duplicate_groups_match_brute_force(spark, folder, texts):
    assert to_multiset(
        jobs.duplicate_groups(spark, folder)
    ) == brute_force_near_duplicates(list(texts.items()))


def test_shards_are_balanced_by_byte_size(spark, folder, texts):
    shard_sizes = Counter()
    for row in jobs.balanced_shards(spark, folder).collect():
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) < 20
    )


def test_quality_verdicts(spark, folder, texts, marks):
    result = jobs.quality_verdicts(spark, folder).collect()
    for row in result:
        assert tuple(row[name] for name in BASE_COUNTS) == plain_counts(
            texts[row.doc_id]
        )
    eval_rows = [
        row
        for row in result
        if row.held_out and row.doc_id in marks and not row.base_failed
    ]
    assert sum(
        row.kept == marks[row.doc_id]["quality"] for row in eval_rows
    ) > 0.95 * len(eval_rows)


@pytest.mark.parametrize(
    "job, label, held, of",
    [(jobs.quality_scores, "quality", 2, 4), (jobs.toxicity_scores, "toxic", 1, 3)],
)
def test_held_out_accuracy(spark, folder, texts, marks, job, label, held, of):
    result = job(spark, folder).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (n, fold(n, of) == held) for n in texts
    )
    eval_rows = [row for row in result if row.held_out and row.doc_id in marks]
    assert sum(
        row.predicted == marks[row.doc_id][label] for row in eval_rows
    ) > 0.95 * len(eval_rows)


def test_pipeline_packs_deduplicated_clean_documents(spark, folder, texts, marks):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    }
    assert {
        size
        for *_, size in brute_force_near_duplicates([(n, texts[n]) for n in output_ids])
    } == {1}
    clean_ids = {n for n, row in marks.items() if row["quality"] and not row["toxic"]}
    singleton_ids = {
        n
        for n, *_, size in brute_force_near_duplicates(list(texts.items()))
        if size == 1
    }
    assert clean_ids & singleton_ids <= output_ids
    assert len(output_ids & marks.keys() - clean_ids) < 0.05 * len(
        marks.keys() - clean_ids
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_without_modifying_them(spark, rows):
    docs = make_documents(spark, rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered = stage(spark, docs, sample_dir())
        assert filtered.dtypes == docs.dtypes and to_multiset(filtered) <= to_multiset(
            docs
        )
    assert pack(spark, docs, sample_dir()).filter("piece = 0").count() == len(rows)


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(["balanced_shards", "--data", sample_dir(), "--out", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        read_records(sample_dir(), "documents")
    )
