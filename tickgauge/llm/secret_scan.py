"""Credential detection and redaction.

All rules are compiled into one minimal DFA, so a scan costs one table lookup per byte regardless of the number of
rules. The DFA reports candidate regions and the rules that match in each. A rule's own regex runs only within those
short regions, to extract its capture group and resolve overlapping matches.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.arrays import count_code_points, get_bytes_and_offsets
from tickgauge.llm.byte_patterns import SEPARATOR, BytePatterns
from tickgauge.llm.texts import (
    map_batches,
    iter_batch_slices,
    replace_spans,
    select_texts,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule. The secret is the last capture group of ``pattern``, or the whole match if it has no groups.

    Matches are leftmost and non-overlapping within a rule; those whose secret is shorter than ``min_length`` bytes are
    then dropped. Prefer ``min_length`` to counted repetition, which multiplies the number of DFA states. With
    ``whole_match`` the span covers the entire match, such as a password together with its variable name;
    ``min_length`` still applies to the secret alone.
    """

    kind: str
    pattern: str
    min_length: int = 1
    ignore_case: bool = False
    whole_match: bool = False


# Credential assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
# The base rules, plus the documented prefixes and formats of common tokens and keys.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("upper_hex", r"[0-9A-F]+", 32),
    Rule(
        "provider",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+",
        24,
    ),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 30),
    Rule("bearer", r"Bearer +([A-Za-z0-9+/_.=~-]+)", 20),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 3),
    Rule("private_key", r"PRIVATE KEY-----\r?\n([A-Za-z0-9+/=\r\n]+)", 32),
)


class Scanner:
    """A compiled set of secret detection rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = tuple(rules)
        self._expressions = [
            re.compile(rule.pattern.encode(), re.IGNORECASE * rule.ignore_case)
            for rule in rules
        ]
        self._combined = BytePatterns(self._expressions)

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as (kind, start, end) in code points, sorted by start and then by rule order."""
        data, offsets = get_bytes_and_offsets(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        text_starts = offsets[:-1] + np.arange(len(texts))
        starts, ends, rule_masks = self._combined.stretches(data)
        matches = []
        for rule_id, (rule, regex) in enumerate(zip(self._rules, self._expressions)):
            for region in np.flatnonzero(
                (rule_masks >> rule_id & 1).astype(bool)
                & (ends - starts >= rule.min_length)
            ):
                for match in regex.finditer(data.data, starts[region], ends[region]):
                    start, end = match.span(regex.groups)
                    if end - start >= rule.min_length:
                        if rule.whole_match:
                            start, end = match.span()
                        matches.append((start, rule_id, end))

        starts, rule_ids, ends = np.array(sorted(matches), np.int64).reshape(-1, 3).T
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        spans = count_code_points(
            data, text_starts[text_indices], np.stack([starts, ends])
        ).T.tolist()
        secrets = [[] for _ in range(len(texts))]
        for text_index, rule_id, span in zip(text_indices, rule_ids, spans):
            secrets[text_index].append((self._rules[rule_id].kind, *span))
        return secrets


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``) for every row, including duplicates.

    Offsets are in code points, with exclusive ends. Secrets are sorted by start and then by rule order; spans from
    different rules may overlap. A null or empty text has no secrets. Requires no shuffle.
    """
    scanner = Scanner(rules)
    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return map_batches(
        select_texts(docs),
        lambda batch: [batch["doc_id"], scanner.scan(batch["text"])],
        schema,
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``mask``, preserving all rows, columns and null texts."""
    scanner = Scanner(rules)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = []
        for batch_slice in iter_batch_slices(filled := texts.fill_null("")):
            for text, secrets in zip(
                texts[batch_slice].to_pylist(), scanner.scan(filled[batch_slice])
            ):
                redacted.append(
                    replace_spans(text, [secret[1:] for secret in secrets], mask)
                    if secrets
                    else text
                )
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", redact(F.make_valid_utf8(F.col("text").cast("string")))
    )
