"""Turn raw documents into packed training sequences: quality, toxicity, deduplication, packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's
output. ``sf_dir`` is the table directory, which contains the labelled documents used to train the
two classifiers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.llm import cli, jobs, near_duplicates, packing
from ledewire.sources.tables import spread
from ledewire.workspace import materialize_as_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows that pass the quality classifier, unchanged. Texts with no words are dropped."""
    scored = jobs.with_quality(_nest_original_row(docs), sf_dir)
    return scored.filter(F.col("score") >= jobs.DECISION_THRESHOLD).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows not flagged by the toxicity lexicon, unchanged. Texts with no words are kept."""
    scored = jobs.with_toxicity(_nest_original_row(docs), sf_dir)
    return scored.filter(F.col("score") < jobs.DECISION_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Texts with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return each piece's sequence position and token ``ids``.

    A text with no words becomes a single end token. Use ``packing.assemble_sequences`` to aggregate
    the result into one row per sequence.
    """
    packed = packing.pack_pieces(
        jobs.split_with_checksums(spread(docs, "doc_id")), jobs.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that scoring cannot overwrite an existing ``score`` column."""
    return spread(docs, "doc_id").select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    cli.main(job=run)
