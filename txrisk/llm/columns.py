"""Column expressions for documents, and helpers to pass columns through without name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

MAX_DOC_ID = 2**63 - 1


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return a non-null composite sort key of document id and text hash.

    The hash distinguishes texts that share an id. Null ids sort last, and duplicate rows have the
    same key.
    """
    return {
        "rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        "variant": F.xxhash64(text_bytes()),
    }


def pack_columns(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and nest all other columns in the ``rest`` struct to avoid collisions."""
    other_cols = (
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name not in keep_cols
    )
    return df.select(*keep_cols, F.struct(*other_cols).alias("rest"))


def unpack_columns(
    df: DataFrame, column_names: Sequence[str], /, **new_cols: Column
) -> DataFrame:
    """Reverse ``pack_columns``: restore ``column_names``, adding or overwriting with ``new_cols``."""
    packed_names = df.schema["rest"].dataType.names
    columns = {}
    for name in column_names:
        if name.lower() in new_cols:
            columns[name.lower()] = new_cols[name.lower()]
        else:
            columns[name] = F.col("rest")[name] if name in packed_names else F.col(name)
    return df.select(
        *(value.alias(name) for name, value in (columns | new_cols).items())
    )


def update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after ``text`` has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
