"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(
    ids: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cosine_groups(
    vectors: dict[int, Sequence[float]], cosine: float
) -> dict[int, tuple]:
    """Return each id's neighbour count, component id and whether deduplication keeps it."""
    ids = np.array([*vectors])
    matrix = np.array([*vectors.values()], np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= cosine) & ~np.eye(len(ids), dtype=bool)
    roots = connected_components(vectors, ids[np.argwhere(adjacency)].tolist())
    return {
        i: (n, roots[i], roots[i] == i)
        for i, n in zip(vectors, adjacency.sum(axis=1).tolist())
    }


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(x).encode(), 42) for x in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    ids = np.array([*fingerprints])
    values = np.array([*fingerprints.values()], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    return connected_components(fingerprints, ids[np.argwhere(adjacency)].tolist())


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(pii_type, match[0])
    ]


def _is_valid(pii_type: str, match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if pii_type == "card":
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate all words by weights 1, 2, 3, redistributing until no target exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    capped: dict[str | None, float] = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * x / sum(weights.values())
            for source, x in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        for source in over_cap:
            capped[source] = 3.0 * sizes[source]
            del weights[source]


def token_ids(text: str | None, tokenizer_path: str, end_id: int) -> list[int]:
    return [
        *_tokenizer(tokenizer_path).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(packed(ids))
