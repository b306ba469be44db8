"""Plain Python reference implementations of the corpus operators. Input rows are ``(doc_id, text)`` tuples."""

import re
from collections import Counter
from hashlib import sha256

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def repeated_bytes(rows, size: int) -> list[tuple]:
    """Return each document's id, byte length, removed byte count, removed span count and remaining bytes' digest."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in encoded_docs for window in windows(data, size)
    )
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, size)):
            if counts[window] > 1:
                removal_mask[start : start + size] = b"x" * size
        remaining = bytes(
            value for value, removed in zip(data, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(data),
                removal_mask.count(b"x"),
                len(re.findall(b"x+", removal_mask)),
                sha256(remaining).hexdigest(),
            )
        )
    return results


def repeated_passages(rows, size: int) -> list[tuple]:
    """Return each document's id and space-joined words, after removing passages that also occur under a lower id."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in windows(tuple(words(text)), size) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in rows:
        removed_positions = set()
        for start, window in enumerate(windows(tuple(words(text)), size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + size))
        results.append(
            (
                doc_id,
                " ".join(
                    word
                    for pos, word in enumerate(words(text))
                    if pos not in removed_positions
                ),
            )
        )
    return results


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = windows(tokens, 3) or [tokens] * bool(tokens)
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(values, radius: int) -> dict[int, frozenset]:
    components = {}
    for value in set(values):
        adjacent = [
            components[other]
            for other in components
            if ((value ^ other) % 2**64).bit_count() <= radius
        ]
        merged = frozenset({value}.union(*adjacent))
        components |= dict.fromkeys(merged, merged)
    return components


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated = {
        start + offset
        for start, trigram in enumerate(windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def closest_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best
