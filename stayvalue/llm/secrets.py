"""Detect and redact credentials using known patterns and high-entropy string detection.

An entropy candidate is a long run of characters from one character class. It is flagged as a secret if the
Shannon entropy of any sliding window reaches the threshold for that class. This also detects a key after a
long low-entropy prefix, which would dilute the entropy of the whole string.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.llm.batches import (
    select_id_and_text,
    map_text_batches,
    quoted_col,
    apply_text_udf,
)

Span = tuple[str, int, int]
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretPattern:
    """A match of ``regex`` is a secret if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """A run of ``characters`` is a secret if any sliding ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def regex(self) -> str:
        """Regex that matches candidates, including any trailing ``=`` padding."""
        return f"[{self.characters}]{{{self.window},}}={{0,2}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    EntropyRule("entropy_base64", "A-Za-z0-9+/_-", 24, 4.1),
)
# Known false positives of entropy detection. Each pattern is applied to the candidate with re.search.
ALLOWLIST_PATTERNS = (
    r"^[^0-9]*$",  # words and identifiers
    r"^[^A-Za-z]*$",  # numbers
    r"^(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]{0,4}+(?![A-Za-z0-9])|[0-9]++(?![A-Za-z])|[/_+-])++$",  # paths, slugs
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|xxxxxx",  # documentation placeholders
    r"(?i)0123456789|abcdefghij",  # sequential characters
)


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, updating only two counts per step."""
    n_log_n = [0.0] + [count * math.log2(count) for count in range(1, window_size + 1)]
    counts = Counter(candidate[: window_size - 1])
    total = sum(n_log_n[count] for count in counts.values())
    for outgoing, incoming in zip(
        candidate, candidate[window_size - 1 :], strict=False
    ):
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        yield math.log2(window_size) - total / window_size
        total += n_log_n[counts[outgoing] - 1] - n_log_n[counts[outgoing]]
        counts[outgoing] -= 1


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets. The ``allowed`` list suppresses only entropy findings, never pattern matches.

    The regexes in ``patterns`` and ``classes`` must be compatible with both Python and RE2.
    """

    patterns: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[EntropyRule, ...] = ENTROPY_RULES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS

    def _random(self, candidate: str, rule: EntropyRule) -> bool:
        if any(re.search(pattern, candidate) for pattern in self.allowed):
            return False
        return any(
            entropy >= rule.min_bits - 1e-9
            for entropy in window_entropies(candidate, rule.window)
        )

    def spans(self, text: str) -> list[Span]:
        """Return (kind, start, end) for each finding, sorted by start and then by rule order."""
        findings = [
            (pattern.kind, *match.span())
            for pattern in self.patterns
            for match in re.finditer(pattern.regex, text, re.ASCII)
            if len(match[pattern.group]) >= pattern.min_length
        ]
        is_covered = np.zeros(len(text), bool)
        for _, start, end in findings:
            is_covered[start:end] = True
        for rule in self.classes:
            for match in re.finditer(rule.regex, text):
                if not is_covered[match.start() : match.end()].all() and self._random(
                    match[0].rstrip("="), rule
                ):
                    findings.append((rule.kind, *match.span()))
                    is_covered[match.start() : match.end()] = True
        return sorted(findings, key=lambda span: span[1])

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return a mask of texts with any match or candidate. This vectorized prefilter lets the rest skip the full scan."""
        return pc.match_substring_regex(
            texts,
            "|".join(f"(?:{rule.regex})" for rule in self.patterns + self.classes),
        )


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: ``kind``, ``start`` and ``end`` in code points (0-based, end exclusive).

    A pattern's span covers its whole match. Matches of the same kind are leftmost and non-overlapping, while
    different kinds may overlap. A high-entropy string is reported only if earlier findings do not fully cover it.
    Spans with the same start are sorted by rule order.

    A null or empty text has no spans. Duplicate rows and rows with a null id are scanned like any other.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        row_flags = enumerate(scanner.suspects(texts).to_pylist())
        spans = [
            scanner.spans(texts[row].as_py()) if needs_scan else []
            for row, needs_scan in row_flags
        ]
        return {"doc_id": batch["doc_id"], "spans": pa.array(spans, SPANS_TYPE)}

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_text_batches(
        select_id_and_text(docs, id_col, text_col), scan_batch, schema
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each finding with ``marker``, merging overlapping findings. Preserves all rows and null texts."""

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for _, start, end in scanner.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        needs_scan = scanner.suspects(texts)
        redacted = pa.array(
            map(redact_text, texts.filter(needs_scan).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, needs_scan, redacted)

    text = quoted_col(text_col)
    return docs.withColumn(
        text_col, F.when(text.isNotNull(), apply_text_udf(text, redact_batch, "string"))
    )
