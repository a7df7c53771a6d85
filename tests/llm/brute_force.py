"""Brute-force reference implementations used to verify the operators."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations, pairwise

import xxhash
from tokenizers import Tokenizer

from epiledger.llm.queries import VOCABULARY
from epiledger.llm.tokens import tokenizer_file


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for u, v in combinations(list(components), 2):
        if components[u] is not components[v] and has_edge(u, v):
            merged = components[u] | components[v]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return [
        (doc_id, value - (value >> 63 << 64), roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def reference_removal(texts: dict, window: int) -> list[tuple]:
    def extract_ngrams(data: bytes) -> list[bytes]:
        return [data[start : start + window] for start in range(len(data) - window + 1)]

    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        ngram for data in encoded.values() for ngram in extract_ngrams(data)
    )
    rows = []
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start, ngram in enumerate(extract_ngrams(data)):
            if counts[ngram] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        deduplicated = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        rows.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


def reference_packing(texts: dict, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(VOCABULARY)))
    chunks = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            crc = zlib.crc32(struct.pack(f"<{end - start}I", *token_ids[start:end]))
            chunks.append(
                (doc_id, chunk_index, start, end - start, crc, token_ids[start:end])
            )
    return chunks


def validate_sequences(rows, capacity: int) -> dict:
    """Return each sequence's chunks in order, asserting they are contiguous and fit `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def passes_luhn(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )
