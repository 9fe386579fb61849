"""Predefined jobs over a directory with the tables ``documents``, ``labels`` and ``embeddings``.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.llm import byte_bpe, packing, token_store
from ledewire.llm.language_model import score_language
from ledewire.llm.near_duplicates import near_duplicate_groups
from ledewire.llm.quality_rules import apply_quality_rules, fit_quality_trees
from ledewire.llm.sharding import assign_shards
from ledewire.llm.subword_classifier import classify, fit_subword_model
from ledewire.llm.texts import text_digest
from ledewire.llm.tokenizing import load_encoder, tokenizer_file
from ledewire.llm.toxicity import fit_lexicon, score_toxicity
from ledewire.llm.vector_search import quantize, top_inner_products
from ledewire.sources.tables import spread
from ledewire.workspace import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
DECISION_THRESHOLD = 0.7
SEQUENCE_TOKENS = 4096

TOP_NEIGHBOURS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, d.vec_id,
            coalesce(list_dot_product(q.v[:len(d.v)], d.v[:len(q.v)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors d ON q.vec_id % 100 = 0 AND q.vec_id <> d.vec_id
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for every hundredth embedding."""
    vector = quantize(F.col("embedding"), scale=1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six sevenths of the corpus."""
    held_out = _in_fold(2, of=7)
    scores = score_language(_read_texts(spark, data_dir), learn=~held_out).drop(
        "learned"
    )
    return scores.select("doc_id", held_out, *scores.columns[1:])


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back document offsets, lengths and checksums."""
    store_path = new_scratch_path(spark, "tokens")
    encode = load_encoder(spark, tokenizer_file(WORD_TOKENIZER), end_id=2)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), store_path, encode
    )
    stored = token_store.read_token_store(spark, store_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a group of exact and near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a quarter of the labels held out."""
    return _select_predictions(
        with_quality(_read_texts(spark, data_dir), data_dir), _quality_fold()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    return _select_predictions(
        with_toxicity(_read_texts(spark, data_dir), data_dir), _toxicity_fold()
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(doc_metadata, 16, group=F.col("digest"), size=F.col("size"))
    return sharded.drop("digest").withColumn("grown_shard", F.lit(None).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to each document's statistics, with a quarter of the labels held out."""
    forest = fit_quality_trees(
        *_load_training_data(spark, data_dir, "quality", _quality_fold())
    )
    return apply_quality_rules(_read_texts(spark, data_dir), forest).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
        _quality_fold(),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 4,096 tokens and return the position of each piece."""
    return packing.pack_pieces(
        split_with_checksums(_read_texts(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through byte-level BPE and hash the ids and the decoded bytes."""
    vocabulary = byte_bpe.load_vocabulary(tokenizer_file(BYTE_RANKS))
    return byte_bpe.encode_texts(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def with_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality ``score`` from a classifier trained on the labelled data in ``data_dir``."""
    training_data = _load_training_data(
        docs.sparkSession, data_dir, "quality", _quality_fold()
    )
    return classify(docs, fit_subword_model(*training_data))


def with_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a toxicity ``score`` from a lexicon fitted on the labelled data in ``data_dir``."""
    training_data = _load_training_data(
        docs.sparkSession, data_dir, "toxic", _toxicity_fold()
    )
    return score_toxicity(docs, fit_lexicon(*training_data))


def split_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in a sequence, with token ids and their checksum."""
    encode = load_encoder(docs.sparkSession, tokenizer_file(WORD_TOKENIZER), end_id=1)
    pieces = packing.split_into_pieces(docs, encode, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _in_fold(fold: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")


def _quality_fold() -> Column:
    return _in_fold(2, of=4)


def _toxicity_fold() -> Column:
    return _in_fold(1, of=3)


def _load_training_data(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    docs = read_table(spark, data_dir, "documents")
    return docs, labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out, "score", predicted.alias("predicted"))
