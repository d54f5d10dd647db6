"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns. See the operators in ``txrisk.llm`` for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import queries
from txrisk.llm.mixing import build_mixed_documents
from txrisk.llm.shuffles import materialize
from txrisk.llm.simhash import remove_near_duplicates
from txrisk.llm.substring_dedup import remove_duplicate_substrings


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or rules learned from the labels in ``sf_dir``."""
    return queries.train_quality_rules(spark, sf_dir).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings seen earlier in the corpus and drop documents left empty."""
    return remove_duplicate_substrings(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return build_mixed_documents(docs, queries.RECIPE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ids, a token count and verification digests."""
    return queries.tokenize_documents(docs).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("bpe_round_trip", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
