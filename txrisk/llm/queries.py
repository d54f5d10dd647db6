"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the ``documents``, ``labels``, ``conversations`` and ``embeddings`` Parquet
tables. Large outputs are reported as counts and SHA-256 digests so that runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.bpe import encode_texts, get_tokenizer_path
from txrisk.llm.columns import text_bytes
from txrisk.llm.labels import in_fold
from txrisk.llm.licenses import train_license_model
from txrisk.llm.mixing import Recipe, mix_sources
from txrisk.llm.neighbours import build_index
from txrisk.llm.quality_network import train_quality_network
from txrisk.llm.quality_rules import DecisionList, learn_quality_rules
from txrisk.llm.simhash import find_near_duplicates
from txrisk.llm.substring_dedup import find_duplicate_substrings
from txrisk.llm.toxicity import train_toxicity_model
from txrisk.sources.tables import table_path

RECIPE = Recipe(weights=(3, 1, 2), volume=1.5, max_repeats=2)
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def train_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn quality rules from the labelled documents in ``data_dir``."""
    return learn_quality_rules(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add token ``ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    encoded_df = encode_texts(
        docs, get_tokenizer_path(TOKENIZER, tokenizer_dir), decode=True
    )
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).drop("decoded")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A quarter of the ids is held out from training."""
    return _train_and_classify(
        spark, data_dir, train_quality_network, in_fold(4, 2), threshold=0.7
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids is held out from training."""
    return _train_and_classify(
        spark, data_dir, train_toxicity_model, in_fold(5, 0), threshold=0.5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mixed_df = mix_sources(_read_documents(spark, data_dir, "source"), RECIPE)
    return mixed_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license, if any, and all license families it mentions."""
    docs = _read_documents(spark, data_dir)
    licenses_df = train_license_model(docs).scan(docs)
    return licenses_df.withColumn("families", F.array_join("families", ","))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    embeddings_df = read(spark, data_dir, "embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document and decode it again."""
    encoded_df = tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and any rejection reason."""
    evaluated_df = train_quality_rules(spark, data_dir).judge(
        _read_documents(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 100+ bytes that duplicate earlier text, and summarize each document."""
    num_bytes = F.length(text_bytes()).cast("long")
    return find_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = find_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text", *more)


def _train_and_classify(
    spark: SparkSession, data_dir: str, train, held_out, threshold: float
) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    model = train(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
