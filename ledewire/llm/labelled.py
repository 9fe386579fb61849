"""Size-limited sampling of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.llm.texts import sanitized_text


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``(example, text, label)``, up to ``max_rows`` rows and ``max_bytes`` of whole texts.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id, or a label other than 0 or 1, are
    ignored. Rows are deduplicated by text and label, so heavily duplicated texts cannot dominate
    the sample. Texts are selected in order of their hash, ``example``, which makes the sample
    independent of partitioning.
    """
    texts = docs.select("doc_id", sanitized_text()).withColumn(
        "example", F.xxhash64("text")
    )
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    candidates = (
        texts.select("doc_id", "example", F.octet_length("text").alias("size"))
        .join(valid_labels.distinct(), "doc_id")
        .select("example", "label", "size")
        .distinct()
        .orderBy("example", "label")
        .limit(max_rows)
        .toArrow()
    )
    within_budget = pa.array(
        _fits_in_budget(candidates["size"].to_pylist(), max_bytes), pa.bool_()
    )
    sampled = docs.sparkSession.createDataFrame(candidates.filter(within_budget))
    return (
        texts.join(F.broadcast(sampled), "example")
        .select("example", "text", "label")
        .distinct()
    )


def _fits_in_budget(sizes: list[int], budget: int) -> list[bool]:
    """Return a mask that greedily selects, in order, each size that fits the remaining budget."""
    fits = []
    for size in sizes:
        fits.append(size <= budget)
        budget -= size * fits[-1]
    return fits
