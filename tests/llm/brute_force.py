"""Brute-force reference implementations used to verify the corpus operators."""

import hashlib
import os
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(sets: dict, threshold: str) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    roots = {key: key for key in sets}
    hashed_sets = {
        key: set(map(hash, members)) for key, members in sets.items() if members
    }
    for (a, left), (b, right) in combinations(hashed_sets.items(), 2):
        if roots[a] != roots[b] and denominator * min(
            len(left), len(right)
        ) >= numerator * max(len(left), len(right)):
            overlap = len(left & right)
            if denominator * overlap >= numerator * (len(left) + len(right) - overlap):
                min_root, max_root = sorted((roots[a], roots[b]))
                roots = {
                    key: min_root if root == max_root else root
                    for key, root in roots.items()
                }
    return roots


def find_near_duplicates(
    docs: Iterable[tuple], width: int, threshold: str
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in docs}
    return sorted(
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(shingles, threshold).items()
    )


def find_exact_duplicates(docs: Iterable[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (n, min(ids), len(ids), n == min(ids), sha256(text))
        for text, ids in groups.items()
        for n in ids
    )


def build_expected_captures(pages: Iterable[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        capture_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), sha256(payload), *capture_fields))
    return rows


def find_secret_spans(
    text: str | None, rules: Iterable, full_match_kinds: tuple[str, ...] = ()
) -> list[tuple[str, int, int]]:
    spans = []
    for rule in rules:
        regex = re.compile(rule.pattern, re.ASCII | re.IGNORECASE * rule.ignore_case)
        matches = [
            m
            for m in regex.finditer(text or "")
            if len(m[regex.groups].encode()) >= rule.min_length
        ]
        spans += [
            (
                rule.kind,
                *match.span(0 if rule.kind in full_match_kinds else regex.groups),
            )
            for match in matches
        ]
    return sorted(spans, key=lambda span: span[1])


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_text(text: str | None) -> bytes:
    return np.array(
        tokenizer().encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def find_license_mentions(text: str | None) -> tuple:
    """Return the word count, mention count, first and last mention positions, and license labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = [(phrase.split(), label) for phrase, label in _LICENSE_PHRASES.items()]
    mentions = [
        (i, label)
        for ngram, label in phrases
        for i in range(len(words))
        if words[i : i + len(ngram)] == ngram
    ]
    positions = [i for i, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def match_url_rule(url: str | None, rules: Iterable[tuple]) -> tuple:
    """Return the host, path, longest matching rule and its verdict. The last two are None if no rule matches."""
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(None, None))
    return host, path, rule, verdict


def compute_base_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag fixed-rule failures."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )
