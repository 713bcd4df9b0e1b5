"""Brute-force reference implementations of the operators, for small test inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

import xxhash

WHITESPACE = " \t\n\x0b\f\r"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_benchmark_overlap(docs, items, ngram_size=13):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - ngram_size + 1, bool(item_tokens))):
            items_by_ngram[item_tokens[start : start + ngram_size]].add(item_id)
    for doc_id, text in docs:
        tokens = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in items_by_ngram:
                    hits.update(range(start, start + length))
                    matched_ids |= items_by_ngram[tokens[start : start + length]]
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(tokens), len(hits), item_ids, bool(hits) and 20 * len(
            hits
        ) >= len(tokens)


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {i + offset for i in starts for offset in range(8)}
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fingerprint(text) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits))


def group_by_hamming_distance(values, max_distance) -> dict[int, frozenset[int]]:
    """Map each 64-bit value to its connected component, linking values within ``max_distance``."""
    groups = {value: frozenset([value]) for value in values}
    for left in groups:
        for right in groups:
            if (
                right not in groups[left]
                and ((left ^ right) % 2**64).bit_count() <= max_distance
            ):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def without_repeats(docs, min_bytes):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[i : i + min_bytes] for text in texts for i in range(len(text))
    )
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, drop in zip(text, mask) if not drop
        )


def remove_common_lines(docs, min_chars, min_documents, select_doc_to_keep):
    def normalize(line):
        return lower(line.strip(WHITESPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_chars
            or len(doc_ids_by_line[normalize(line)]) < min_documents
            or select_doc_to_keep(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped: set = set()
    while True:
        remaining = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[name] for name in capped
        )
        total_weight = sum(weights[name] for name in sizes.keys() - capped)
        targets = {
            name: (
                max_epochs * size
                if name in capped
                else remaining * weights[name] / total_weight
            )
            for name, size in sizes.items()
        }
        over_cap = {name for name in sizes if targets[name] > max_epochs * sizes[name]}
        if not over_cap:
            return targets
        capped |= over_cap


def allocate_sainte_lague(votes: dict, seats: int, seat_caps: dict) -> list:
    """Return the winner of each seat in allocation order. Ties go to the earlier party."""
    seat_counts, winners = Counter(), []
    for _ in range(seats):
        eligible = [party for party in votes if seat_counts[party] < seat_caps[party]]
        winners.append(
            max(eligible, key=lambda party: votes[party] / (2 * seat_counts[party] + 1))
        )
        seat_counts[winners[-1]] += 1
    return winners


def count_greedy_subwords(word: str, vocabulary: set[str]) -> int | None:
    start = num_subwords = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(start + 1, len(word) + 1)
        ends = [end for end in ends if prefix + word[start:end] in vocabulary]
        if not ends:
            return None
        start, num_subwords = ends[-1], num_subwords + 1
    return num_subwords


def has_contiguous_slots(shard_slot_pairs) -> bool:
    by_shard = groupby(sorted(shard_slot_pairs), key=lambda pair: pair[0])
    return all(slot == i for _, pairs in by_shard for i, (_, slot) in enumerate(pairs))
