"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txrisk.sources.tables import create_literal_df, table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = (
    "an ar be da el en fi go ha in ko la me ni or pa ri so ta ul ve wé yö".split()
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of synthetic words, with a few sentences per line."""
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full_rows = [
        (doc_id, text, "xx", *(rest or ["web"]), text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENTS_SCHEMA)


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a labels DataFrame from ``(doc_id, label)`` rows, using the label for both columns."""
    return create_literal_df(
        spark, [(doc_id, label, label) for doc_id, label in rows], LABELS_SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and ids."""
    rng = random.Random(11)
    duplicate_row = (3, generate_text(rng, 60), "web")
    return [
        (0, None, None),
        (1, "", "web"),
        (2, " \n\t", ""),
        duplicate_row,
        duplicate_row,
        (4, generate_text(rng, 50), "web"),
        (4, generate_text(rng, 50), "books"),
        (None, generate_text(rng, 40), None),
        (None, None, "books"),
        (-(2**63), generate_text(rng, 30_000), "books"),
        (2**63 - 1, "\U0001f600\x00é" * 400, "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = """rest rank variant copy firsts shorter verdict tree result order section size place
        plan parts counts kept n_words score features margin probability fingerprint root ids
        removed taken words grams family a.b""".split()
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_data_dir(data_dir: os.PathLike, **tables: DataFrame | pa.Table) -> str:
    """Write the tables to ``data_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)
