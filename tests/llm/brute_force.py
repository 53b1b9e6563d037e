"""Pure Python reference implementations that share no code with the operators under test."""

import base64
import hashlib
import re
from collections import Counter
from itertools import combinations


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def _ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def decontamination(tables: dict) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))

    item_ids_by_ngram = {}
    for item in tables["benchmark"]:
        if words := tokenize(item["text"]):
            for ngram in _ngrams(words, min(10, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(str(item["item_id"]))
    rows = []
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for row in tables["documents"]:
        words, hits, item_ids = tokenize(row["text"]), set(), set()
        for n in ngram_sizes:
            for start, ngram in enumerate(_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + n))
                    item_ids |= item_ids_by_ngram[ngram]
        n_spans = sum(position - 1 not in hits for position in hits)
        digest = sha256(",".join(sorted(item_ids)))
        rows.append(
            (
                row["doc_id"],
                len(words),
                len(hits),
                len(item_ids),
                digest,
                bool(hits),
                n_spans,
            )
        )
    return rows


def quality_rules(tables: dict) -> list[tuple]:
    rows = []
    for row in tables["documents"]:
        text, words = row["text"] or "", _words(row["text"])
        lines = [line for line in text.split("\n") if _words(line)]
        counts = Counter(_ngrams(words, 5))
        starts = [
            start for start, ngram in enumerate(_ngrams(words, 5)) if counts[ngram] > 1
        ]
        repeats = len({start + offset for start in starts for offset in range(5)})
        chars = sum(map(len, words))
        duplicates = len(lines) - len(set(lines))
        symbols, letters, capitals = (
            len(re.findall(pattern, text))
            for pattern in ("[#*$%&|<>]", r"[A-Za-z]|[^\x00-\x7f]", "[A-Z]")
        )
        failed = len(words) < 10 or 100 * repeats > 20 * len(words)
        passes_all = (
            not failed
            and 2 * duplicates <= len(lines)
            and 10 * symbols <= len(words)
            and 2 * letters >= chars
            and 2 * capitals <= letters
            and 2 <= chars / len(words) <= 15
        )
        rows.append(
            (
                row["doc_id"],
                len(words),
                chars,
                symbols,
                duplicates,
                repeats,
                failed,
                passes_all,
            )
        )
    return rows


def line_dedup(tables: dict, min_lines: int = 1, min_chars: int = 1) -> list[tuple]:
    rows, seen_suffixes = [], {}
    for row in sorted(tables["documents"], key=lambda row: row["doc_id"]):
        lines = [] if row["text"] is None else row["text"].split("\n")
        removed, n_runs, max_end = set(), 0, 0
        for start, line in enumerate(lines):
            match_length = max(
                (
                    common(lines[start:], suffix)
                    for suffix in seen_suffixes.get(line, [])
                ),
                default=0,
            )
            seen_suffixes.setdefault(line, []).append(lines[start:])
            run = "".join(lines[start : start + match_length])
            meets_min_length = match_length >= min_lines and len(run) >= min_chars
            if start + match_length > max_end and meets_min_length and _words(run):
                removed.update(range(start, start + match_length))
                n_runs += 1
            max_end = max(max_end, start + match_length)
        deduped = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        rows.append(
            (
                row["doc_id"],
                len(lines),
                len(removed),
                n_runs,
                deduped if lines else None,
            )
        )
    return rows


def common(sequence, other) -> int:
    """Return the length of the common prefix of two sequences."""
    mismatches = (i for i, (a, b) in enumerate(zip(sequence, other)) if a != b)
    return next(mismatches, min(len(sequence), len(other)))


def shingles(text: str | None) -> set[tuple]:
    words = _words(_ascii_lower(text))
    return set(_ngrams(words, min(5, len(words)))) if words else set()


def near_dedup(tables: dict, percent: int = 85) -> list[tuple]:
    sets = {row["doc_id"]: shingles(row["text"]) for row in tables["documents"]}
    clusters = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            low, high = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in clusters.items()
    ]


def substring_dedup(tables: dict, length: int = 50) -> list[tuple]:
    rows, seen = [], set()
    for row in sorted(tables["documents"], key=lambda row: row["doc_id"]):
        data = (row["text"] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + length] = b"x" * length
        seen.update(substrings)
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        n_spans = len(re.findall(b"x+", removal_mask))
        rows.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(deduped),
                n_spans,
                sha256(deduped),
            )
        )
    return rows


def secret_scan(tables: dict) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    rows = []
    for row in tables["documents"]:
        findings = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        ]
        findings.sort(key=lambda span: span[1])
        counts = Counter(kind for kind, _, _ in findings)
        serialized = ",".join(":".join(map(str, span)) for span in findings)
        rows.append(
            (row["doc_id"], *(counts[kind] for kind in rules), sha256(serialized))
        )
    return rows


def warc_round_trip(tables: dict) -> list[tuple]:
    pages = sorted(tables["pages"], key=lambda page: page["page_id"])
    last_id_by_html = {page["html"] or "": page["page_id"] for page in pages}
    rows = []
    for page in pages:
        payload = (page["html"] or "").encode()
        original_id = last_id_by_html[page["html"] or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        rows.append((page["page_id"], len(payload), digest, *kind, page["url"]))
    return rows
