"""Brute-force reference implementations of the operators."""

import re
from collections import Counter

import numpy as np
import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_bytes(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's duplicate byte spans and remaining bytes, given texts in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_dup in zip(data, duplicate_mask) if not is_dup),
            )
        )
    return results


def simhash(text: str | None, size: int = 4) -> int:
    """Return the SimHash fingerprint as an unsigned 64-bit integer."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - size, 0) + 1) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + size]).encode(), 42).intdigest()
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Map ids to component roots, connecting fingerprints within Hamming distance ``radius``."""
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return find_component_roots(ids, ((ids[i], ids[j]) for i, j in near_pairs))


def compute_base_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def find_nearest_neighbours(
    vectors: dict[int, list], query_id: int, k: int
) -> list[tuple[float, int]]:
    """Return ``(distance, id)`` for the ``k`` nearest neighbours, excluding the query itself."""
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    diffs = np.array([vectors[vec_id] for vec_id in ids], float) - np.array(
        vectors[query_id], float
    )
    return sorted(zip(np.sqrt((diffs * diffs).sum(axis=1)).tolist(), ids))[:k]
