"""Detect and redact credentials using a single deterministic finite automaton (DFA) for all rules.

The combined DFA scans the text in reverse, reading each byte once, and records the match start positions for each rule.
Only the matched bytes are read again, to find the end positions. Adding rules therefore adds no passes, and no text is
shuffled.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, when

from tablesmith.llm.arrays import lengths_to_offsets, lists, iter_batch_slices
from tablesmith.llm.automata import (
    SEPARATOR,
    Pattern,
    compile_anchored_dfa,
    compile_reverse_dfa,
)
from tablesmith.llm.corpus import sanitized_text

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, secret_start: bigint, end: bigint>>"
)
_SCAN_BYTES = 1 << 21


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the ``context`` pattern followed by the ``secret`` pattern, both greedily.

    Matches are leftmost and non-overlapping within a rule. A match is discarded if its secret has fewer than
    ``min_length`` characters or less than ``min_entropy`` bits of entropy per character.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    min_entropy: float = 0.0
    ignore_case: bool = False

    def admits(self, secret: str) -> bool:
        """Return whether a matched secret meets the length and entropy thresholds."""
        return len(secret) >= self.min_length and (
            not self.min_entropy or _shannon_entropy(secret) >= self.min_entropy
        )


# Values assigned to credential keywords, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]+-----)?",
    ),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    SecretRule("github", r"(gh[oprsu]|github_pat)_\w+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    SecretRule("google", r"AIza[\w-]+", min_length=39),
    SecretRule(
        "bearer",
        r"[\w.~+/-]+=*",
        context=r"Bearer\x20+",
        min_length=20,
        min_entropy=3.5,
    ),
    SecretRule("url_password", r"[^\s/@]+@", context=r"://[^\s/:@]+:", min_length=4),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """Scan for secrets and return ``(doc_id, spans)`` for every row, including duplicates and rows with a null ID.

    Each span has the rule's ``kind`` and three zero-based code point offsets: the match ``start``, the ``secret_start``
    after the context, and the exclusive ``end``. Spans are sorted by start, then by rule order; spans from different
    rules may overlap. Null or empty text has no spans, and empty input returns no rows. Other columns are ignored.
    Each text is scanned in full, using about ten bytes of memory per input byte.
    """
    return docs.select(
        col("doc_id").cast("bigint"), _Scanner(rules).column().alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``docs`` with ``mask``, merging overlapping or adjacent secrets into one replacement.

    Matched context, null text and all other columns are left unchanged.
    """

    def mask_spans(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for start, end in sorted((span["secret_start"], span["end"]) for span in spans):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    scanner = _Scanner(rules)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_spans, texts.to_pylist(), scanner.spans(texts).to_pylist()),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), redact_texts(sanitized_text()))
    )


def _shannon_entropy(text: str) -> float:
    return sum(
        count * log2(len(text) / count) for count in Counter(text).values()
    ) / len(text)


class _Scanner:
    """A secret scanner whose rules are compiled once for all tasks. Its size is bounded by the DFA state limit."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = tuple(rules)
        self._starts = compile_reverse_dfa(
            [
                Pattern(f"({rule.context})({rule.secret})", rule.ignore_case)
                for rule in rules
            ]
        )
        self._contexts = [
            compile_anchored_dfa(Pattern(rule.context, rule.ignore_case))
            for rule in rules
        ]
        self._secrets = [
            compile_anchored_dfa(Pattern(rule.secret, rule.ignore_case))
            for rule in rules
        ]
        if any(dfa.accepts[0, 0] for dfa in self._secrets):
            raise ValueError("the pattern of a secret must not match the empty text")

    def column(self) -> Column:
        """Return a column expression that finds the secret spans in the ``text`` column."""

        @arrow_udf(_SPANS_TYPE)
        def find_secret_spans(texts: pa.Array) -> pa.Array:
            return self.spans(texts)

        return find_secret_spans(sanitized_text())

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return a list of secret spans for each text."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        return pa.concat_arrays(
            [
                self._scan(texts[rows])
                for rows in iter_batch_slices(text_offsets, _SCAN_BYTES)
            ]
        )

    def _scan(self, texts: pa.Array) -> pa.Array:
        data = SEPARATOR.join(texts.cast(pa.large_binary()).to_pylist()) + SEPARATOR
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        states = self._starts.states(data[::-1])
        accept_indices = np.flatnonzero(self._starts.accepts.any(axis=1)[states])[::-1]
        match_starts = len(data) - 1 - accept_indices
        rule_masks = self._starts.accepts[states[accept_indices]]
        matches = (
            match
            for i, mask in enumerate(rule_masks.T)
            for match in self._matches(i, data, match_starts[mask])
        )
        start, rule_idx, secret_start, end = (
            np.array(sorted(matches), np.int64).reshape(-1, 4).T
        )

        utf8_continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        byte_offsets = np.stack(
            [
                text_offsets[np.searchsorted(text_offsets, start, "right") - 1],
                start,
                secret_start,
                end,
            ]
        )
        text_start, *char_offsets = byte_offsets - np.searchsorted(
            utf8_continuations, byte_offsets
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_idx
        )
        fields = [kinds, *(offset - text_start for offset in char_offsets)]
        spans = pa.StructArray.from_arrays(
            fields, ["kind", "start", "secret_start", "end"]
        )
        return lists(np.searchsorted(start, text_offsets), spans)

    def _matches(
        self, rule_idx: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield a rule's leftmost non-overlapping matches that meet its length and entropy thresholds."""
        start_idx = 0
        while start_idx < len(starts):
            start = int(starts[start_idx])
            for secret_start in reversed(
                list(self._contexts[rule_idx].match_ends(data, start))
            ):
                if end := max(
                    self._secrets[rule_idx].match_ends(data, secret_start), default=0
                ):
                    break
            if self._rules[rule_idx].admits(
                data[secret_start:end].decode(errors="replace")
            ):
                yield start, rule_idx, secret_start, end
            start_idx = starts.searchsorted(end)
