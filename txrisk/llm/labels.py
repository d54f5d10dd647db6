"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.columns import text_or_empty


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` is in ``fold``, by the CRC-32 of its string form. False if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(False))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int, seed: int
) -> DataFrame:
    """Sample up to ``max_documents`` rows of ``(doc_id, label, text)`` by a seeded hash of the id.

    ``labels`` has ``doc_id`` and a 0/1 ``label_col``. Other values are ignored, as are ids with
    conflicting labels. If an id has multiple texts, the lexicographically smallest is kept.
    """
    label = F.col(label_col).try_cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.min(text_or_empty()).alias("text")
    )
