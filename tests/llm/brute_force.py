"""Unoptimized pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_true_runs(flags: bytes) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\x01+", flags)]


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(c[i : i + length]) for i in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    results = []
    for content, hashes in zip(contents, window_hashes):
        removed = bytearray(len(content))
        for i, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removed[i : i + length] = b"\x01" * length
        results.append(
            (
                find_true_runs(removed),
                bytes(b for b, r in zip(content, removed) if not r),
            )
        )
    return results


def compute_text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    } - {()}


def find_near_duplicate_clusters(
    texts: list[str | None], shingle_size: int
) -> list[set[int]]:
    """Return the indices in each text's connected component of the near-duplicate graph."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    clusters = [{i} for i in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 5 * min_size >= 4 * max_size and clusters[a] is not clusters[b]:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                merged = clusters[a] | clusters[b]
                for member in merged:
                    clusters[member] = merged
    return clusters


def find_benchmark_matches(
    texts: list[str | None], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return the word count, matched word spans and sorted matching item IDs for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[i : i + window])].add(item_id)
    results = []
    for tokens in map(tokenize, texts):
        hit_mask = bytearray(len(tokens))
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[i : i + size])) in item_ids_by_ngram:
                    hit_mask[i : i + size] = b"\x01" * size
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(tokens),
                find_true_runs(hit_mask),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def split_url(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.translate(_ASCII_LOWERCASE_TABLE), slash + path


def compute_source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate targets by cycling through weights 5, 2 and 1, capped at 3x each source's size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
