"""Convert titles to hashed TF-IDF vectors for topic clustering.

Unlike keywords, terms are split on whitespace, keep their punctuation, and are filtered with
MLlib's English stop words. A null title is treated as ``""``.
"""

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.workspace import materialize

NUM_BUCKETS = 256
TEXT_COLUMN = "title_text"


def title_text() -> Column:
    """Return the title, replacing null with ``""``."""
    return F.coalesce("title", F.lit(""))


def english_stop_words() -> list[str]:
    """Return the stop words excluded from clustering."""
    return StopWordsRemover.loadDefaultStopWords("english")


def build_term_stages() -> list[Transformer]:
    """Build the pipeline stages that turn ``title_text`` into ``terms`` and ``frequencies``."""
    return [
        Tokenizer(inputCol=TEXT_COLUMN, outputCol="terms"),
        StopWordsRemover(inputCol="terms", outputCol="kept_terms", caseSensitive=True),
        HashingTF(
            inputCol="kept_terms", outputCol="frequencies", numFeatures=NUM_BUCKETS
        ),
    ]


def deduplicate_titles(headlines: DataFrame, *by: str) -> DataFrame:
    """Aggregate to ``(*by, title, headlines)`` so that each title is processed once per group."""
    return headlines.groupBy(*by, title_text().alias("title")).agg(
        F.count("*").alias("headlines")
    )


def tokenize_titles(headlines: DataFrame) -> DataFrame:
    """Return ``(title, position, term, is_stop)`` for every term in each distinct title."""
    tokenizer = build_term_stages()[0]
    titles = headlines.select(title_text().alias(TEXT_COLUMN)).distinct()
    terms = tokenizer.transform(titles).select(
        TEXT_COLUMN, F.posexplode("terms").alias("index", "term")
    )
    return terms.select(
        F.col(TEXT_COLUMN).alias("title"),
        (F.col("index") + 1).alias("position"),
        "term",
        F.col("term").isin(english_stop_words()).alias("is_stop"),
    )


def with_term_frequencies(titles: DataFrame) -> DataFrame:
    """Add each title's sparse ``frequencies`` vector and its ``buckets`` and ``counts`` arrays."""
    hashed = PipelineModel(build_term_stages()).transform(
        titles.withColumn(TEXT_COLUMN, title_text())
    )
    sparse_vector = F.unwrap_udt("frequencies")
    return hashed.select(
        *titles.columns,
        "frequencies",
        sparse_vector["indices"].alias("buckets"),
        sparse_vector["values"].cast("array<int>").alias("counts"),
    )


def materialize_title_vectors(titles: DataFrame) -> DataFrame:
    """Add ``buckets`` and ``counts`` and materialize the result for reuse across fit iterations.

    Stored partitions are sized by data volume, and executor loss only requires rereading them.
    """
    return materialize(with_term_frequencies(titles).drop("frequencies"))


def inverse_document_frequency(
    num_docs: int, doc_frequencies: np.ndarray
) -> np.ndarray:
    """Return each bucket's smoothed IDF weight from its document frequency."""
    return np.log((num_docs + 1) / (doc_frequencies + 1))


def fit_bucket_weights(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the total headline count and per-bucket IDF weights for distinct title vectors.

    Uses a plain aggregation because MLlib's ``IDF`` does not support row weights.
    """
    # Append a sentinel bucket to every title to get the total row count in the same pass.
    exploded = vectors.withColumn(
        "bucket", F.explode(F.array_append("buckets", NUM_BUCKETS))
    )
    doc_counts = np.zeros(NUM_BUCKETS + 1, np.int64)
    for bucket, count in exploded.groupBy("bucket").sum("headlines").collect():
        doc_counts[bucket] = count
    return int(doc_counts[NUM_BUCKETS]), inverse_document_frequency(
        doc_counts[NUM_BUCKETS], doc_counts[:NUM_BUCKETS]
    )


def tf_idf(headlines: DataFrame) -> DataFrame:
    """Return ``(title, bucket, frequency, weight)`` for each distinct title's non-empty buckets."""
    vectors = materialize_title_vectors(deduplicate_titles(headlines))
    _, idf_weights = fit_bucket_weights(vectors)
    entries = F.inline(F.arrays_zip("buckets", "counts")).alias("bucket", "frequency")
    weight = F.col("frequency") * F.get(F.lit(idf_weights), "bucket")
    return vectors.select("title", entries).withColumn("weight", weight)
