"""BPE encoding of arbitrarily long texts by tree concatenation, and decoding.

A long text is recursively bisected, ignoring word boundaries, and the leaves are encoded in
parallel across the cluster. Adjacent nodes are then merged bottom-up. At each merge, a window
around the split point is re-encoded, and doubled until its tokens match those of both sides; it
then replaces the tokens between the two matches. The result equals encoding the text in a single
pass, without one task doing all the work. A short text is a single-leaf tree.

Tokenizers are the JSON files of the ``tokenizers`` library, which encodes leaves and windows.
"""

import array
import itertools
import os
import re
import unicodedata
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.functions.planning import evaluate_once
from txrisk.llm.columns import pack_columns, text_bytes, text_or_empty, unpack_columns
from txrisk.llm.tasks import make_row_udf

LEAF_CHARS = 16_384
INITIAL_WINDOW_CHARS = 64
MIN_MATCHING_TOKENS = 8

_WORD_CACHE_BYTES = 6 * 2**20
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([A-Za-z]+)([{_PUNCTUATION}]?)".encode())
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


class Codec:
    """A tokenizer wrapper that encodes without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, vocabulary = self.tokenizer.model, self.tokenizer.get_vocab()
        self.tokens = dict(zip(vocabulary.values(), vocabulary))
        self.id_type = np.min_scalar_type(max(self.tokens))
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.first_window = max(
            [INITIAL_WINDOW_CHARS, *(2 * len(t.content) for t in added_tokens)]
        )
        self.marks = {
            punct.encode(): self._ids(punct).tobytes() for punct in ["", *_PUNCTUATION]
        }
        self.words, self.cached_bytes = {}, 0
        self.by_word = self._encodes_words_alone()

    def encode(self, text: str) -> np.ndarray:
        """Encode a leaf or window into token ids."""
        return self._ids_by_word(text) if self.by_word else self._ids(text)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` into text, including special tokens. Unknown ids are skipped."""
        if self.tokenizer.decoder is None:
            return " ".join(filter(None, map(self.tokens.get, ids)))
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def concatenate(
        self, leaves: Sequence[tuple[str, np.ndarray]]
    ) -> tuple[str, np.ndarray]:
        """Recursively merge consecutive encoded leaves into the full text and its token ids."""
        if len(leaves) == 1:
            return leaves[0]
        left, left_ids = self.concatenate(leaves[: len(leaves) // 2])
        right, right_ids = self.concatenate(leaves[len(leaves) // 2 :])
        width = self.first_window
        while (ids := self._splice(left, left_ids, right, right_ids, width)) is None:
            width *= 2
        return left + right, ids

    def _splice(
        self,
        left: str,
        left_ids: np.ndarray,
        right: str,
        right_ids: np.ndarray,
        width: int,
    ) -> np.ndarray | None:
        """Return the ids of ``left + right``, or None if ``width`` characters per side are too few.

        Each half of the window is also encoded separately. From the split point outward, it matches
        its side until the window edge affects tokenization; from the edge inward, it matches the
        full window until the split point does. Where these matches overlap, the side and the window
        have the same tokens at the same positions.
        """
        tail, head = left[-width:], right[:width]
        tail_ids = self.encode(tail)
        head_ids = self.encode(head)
        window_ids = self.encode(tail + head)
        replaced_left = _common_prefix_length(tail_ids[::-1], left_ids[::-1])
        replaced_right = _common_prefix_length(head_ids, right_ids)
        trim_left = len(tail_ids) - replaced_left
        trim_right = len(head_ids) - replaced_right
        overlap_left = _common_prefix_length(tail_ids, window_ids) - trim_left
        overlap_right = (
            _common_prefix_length(head_ids[::-1], window_ids[::-1]) - trim_right
        )
        for side, overlap in ((left, overlap_left), (right, overlap_right)):
            if width < len(side) and overlap < MIN_MATCHING_TOKENS:
                return None
        prefix_ids = left_ids[: len(left_ids) - replaced_left]
        middle_ids = window_ids[trim_left : len(window_ids) - trim_right]
        return np.concatenate([prefix_ids, middle_ids, right_ids[replaced_right:]])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type
        )

    def _ids_by_word(self, text: str) -> np.ndarray:
        """Encode like ``_ids`` using a word cache. Uncached plain words skip pre-tokenization."""
        if self.cached_bytes > _WORD_CACHE_BYTES:
            self.words, self.cached_bytes = {}, 0
        words = text.encode().split()
        cache = self.words
        fallback_words = []
        for word in set(words).difference(cache):
            self.cached_bytes += len(word)
            if plain_match := _PLAIN_WORD_PATTERN.fullmatch(word):
                if (normalized := plain_match[1].lower()) not in cache:
                    token_ids = [
                        token.id for token in self.model.tokenize(normalized.decode())
                    ]
                    cache[normalized] = array.array(
                        self.id_type.char, token_ids
                    ).tobytes()
                cache[word] = cache[normalized] + self.marks[plain_match[2]]
            else:
                fallback_words.append(word)
        if fallback_words:
            cache.update(zip(fallback_words, self._ids_of_each(fallback_words)))
        return np.frombuffer(b"".join(map(cache.__getitem__, words)), self.id_type)

    def _ids_of_each(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        encoded = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, self.id_type).tobytes()
        bounds = (
            np.searchsorted(encoded.word_ids, range(len(words) + 1))
            * self.id_type.itemsize
        )
        return [ids[start:end] for start, end in itertools.pairwise(bounds.tolist())]

    def _encodes_words_alone(self) -> bool:
        """Check if word caching is safe: word ends are marked, and case and whitespace ignored."""
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        samples = [
            "",
            "It's",
            "1,5",
            "(Été)",
            "'s",
            "UNHEARD",
            *(f"Word{p}" for p in _PUNCTUATION),
            "",
        ]
        probes = (separator.join(samples * 2) for separator in _ASCII_WHITESPACE)
        return (
            bool(getattr(self.model, "end_of_word_suffix", None))
            and all(re.fullmatch(r"[<\[]\S+", content) for content in added_tokens)
            and all(
                np.array_equal(self._ids_by_word(text), self._ids(text))
                for text in probes
            )
        )


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Bisect text into leaf-sized chunks. Combining marks stay with their base character."""
    split_idx = len(text) // 2
    while split_idx < len(text) and unicodedata.category(text[split_idx]).startswith(
        "M"
    ):
        split_idx += 1
    if len(text) <= leaf_chars or split_idx == len(text):
        return [text]
    return bisect_text(text[:split_idx], leaf_chars) + bisect_text(
        text[split_idx:], leaf_chars
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = LEAF_CHARS,
    decode: bool = False,
) -> DataFrame:
    """Add each text's token ``ids`` and, if ``decode`` is set, their ``decoded`` text.

    ``tokenizer_path`` is a local file on the driver. Null and empty texts have no tokens.
    Special-token strings are encoded as those tokens. Invalid UTF-8 bytes are treated as
    U+FFFD.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character")
    make_codec_udf = _make_codec_udf_factory(docs_df.sparkSession, tokenizer_path)

    def build_result(codec: Codec, ids: np.ndarray) -> tuple:
        return ids.astype(np.int32), codec.decode(ids.tolist()) if decode else None

    def merge_leaves(codec: Codec, leaves: list[dict]) -> tuple:
        parts = [
            (leaf["text"], np.frombuffer(leaf["ids"], codec.id_type)) for leaf in leaves
        ]
        return build_result(codec, codec.concatenate(parts)[1])

    result_type = "struct<ids: array<int>, decoded: string>"
    split_udf = make_row_udf(
        lambda: lambda text: bisect_text(text, leaf_chars), "array<string>"
    )
    encode_doc_udf = make_codec_udf(
        lambda codec, text: build_result(codec, codec.encode(text)), result_type
    )
    encode_leaf_udf = make_codec_udf(
        lambda codec, text: codec.encode(text).tobytes(), "binary"
    )

    packed_df = pack_columns(docs_df, "doc_id", "text")
    is_long = F.length(text_bytes()) > leaf_chars
    short_df = packed_df.filter(~is_long).withColumn(
        "result", evaluate_once(encode_doc_udf(text_or_empty()))
    )

    # Include doc_id in the key so identical texts share a tree only if their ids also match.
    tree_key = F.sha2(F.concat_ws(":", F.hex(F.xxhash64("doc_id")), "text"), 256)
    long_df = packed_df.filter(is_long).withColumn("tree", tree_key)
    leaves_df = long_df.select(
        "tree", F.posexplode(split_udf(text_or_empty())).alias("leaf", "text")
    )
    trees_df = (
        leaves_df.distinct()
        .withColumn("ids", encode_leaf_udf("text"))
        .groupBy("tree")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "text", "ids"))).alias(
                "leaves"
            )
        )
    )
    # Join rows to their grouped leaves before merging, so the results are never shuffled.
    joined_df = long_df.join(trees_df.hint("merge"), "tree")
    merged_df = joined_df.withColumn(
        "result", evaluate_once(make_codec_udf(merge_leaves, result_type)("leaves"))
    )
    encoded_df = short_df.unionByName(merged_df.select(short_df.columns))
    result_cols = ["ids", "decoded"] if decode else ["ids"]
    return unpack_columns(
        encoded_df,
        docs_df.columns,
        **{name: F.col("result")[name] for name in result_cols},
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode token ``ids`` into a ``decoded`` column. A null array yields an empty string."""
    make_codec_udf = _make_codec_udf_factory(encoded_df.sparkSession, tokenizer_path)
    decode_udf = make_codec_udf(lambda codec, ids: codec.decode(ids or []), "string")
    return encoded_df.withColumn("decoded", decode_udf(F.array_compact("ids")))


def _make_codec_udf_factory(spark: SparkSession, tokenizer_path: str):
    """Return a factory for UDFs whose function takes the task's ``Codec`` as its first argument."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def make_codec_udf(func, result_type: str):
        def init_task():
            codec = Codec(tokenizer_broadcast.value)
            return lambda value: func(codec, value)

        return make_row_udf(init_task, result_type)

    return make_codec_udf


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if mismatches.size else min_length
