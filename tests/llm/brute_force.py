"""Brute-force reference implementations of the operators, for small inputs."""

import heapq
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import combinations, groupby, pairwise

import numpy as np


def classes(
    items: Mapping[int, object], is_match: Callable
) -> dict[int, tuple[int, int]]:
    """Return each item's degree and the minimum id in its connected component, comparing all pairs."""
    neighbors = defaultdict(set)
    for a, b in combinations(items, 2):
        if is_match(items[a], items[b]):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in items}


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def duplicate_masks(
    texts: Mapping[int, Sequence], window: int, within_document: bool
) -> dict[int, list[bool]]:
    """Return a mask per text marking the positions covered by a previously seen window."""
    first_seen, masks = {}, {}
    for doc_id, units in sorted(texts.items()):
        masks[doc_id] = [False] * len(units)
        for start in range(len(units) - window + 1):
            position = (doc_id, start if within_document else 0)
            if (
                first_seen.setdefault(units[start : start + window], position)
                < position
            ):
                masks[doc_id][start : start + window] = [True] * window
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[dict]:
    runs = (
        list(indices)
        for is_masked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [{"start": indices[0], "end": indices[-1] + 1} for indices in runs]


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using full alignment."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        next_row = row + 1
        next_row[1:] = np.minimum(
            next_row[1:], row[:-1] + (code_points != ord(character))
        )
        row = np.minimum.accumulate(next_row - offsets) + offsets
    return int(row.min())


class KneserNey:
    """Interpolated modified Kneser-Ney trigram model, implemented with the textbook recursion."""

    def __init__(self, texts: Iterable[Sequence[Hashable]], vocabulary_size: int):
        self.vocabulary_size = vocabulary_size
        self.counts = {
            3: Counter(ngram for text in texts for ngram in self.trigrams(text))
        }
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        self.discounts = {}
        self.totals = Counter()
        self.reserves = Counter()
        for order, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.reserves[ngram[:-1]] += self.discounts[order][min(count, 3)]

    @staticmethod
    def trigrams(tokens: Sequence[Hashable]) -> list[tuple]:
        padded = ["<s>", "<s>", *tokens, "</s>"]
        return list(zip(padded, padded[1:], padded[2:])) if tokens else []

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.vocabulary_size
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.reserves[context] * lower_order_prob
        ) / self.totals[context]

    def perplexity(self, tokens: Sequence[Hashable]) -> float | None:
        neg_log_probs = [
            -math.log(self.probability(ngram)) for ngram in self.trigrams(tokens)
        ]
        return (
            math.exp(sum(neg_log_probs) / len(neg_log_probs)) if neg_log_probs else None
        )


def bm25_ranking(
    texts: Mapping[int, str], queries: Mapping[int, str], k: int
) -> list[tuple]:
    """Return the top ``k`` ``(item_id, rank, doc_id, score)`` rows per query by scoring every document."""

    def tokenize(text: str) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())

    term_freqs = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in texts.items()
        if tokenize(text)
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    total_terms = sum(map(Counter.total, term_freqs.values()))
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    length_norms = {
        doc_id: 12 * (75 + 25 * tf.total() * len(term_freqs) // total_terms)
        for doc_id, tf in term_freqs.items()
    }
    rows = []
    for item_id, query in queries.items():
        query_terms, scores = tokenize(query), Counter()
        for doc_id, tf in sorted(term_freqs.items()):
            for term in filter(tf.get, query_terms):
                scores[doc_id] += idf[term] * (
                    10**9 * tf[term] // (1000 * tf[term] + length_norms[doc_id])
                )
        rows += [
            (item_id, rank, *hit)
            for rank, hit in enumerate((+scores).most_common(k), 1)
        ]
    return rows


def find_min_cost_repair(
    turns: Sequence[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Repair ``(role, text, fault)`` turns by best-first search, returning the cost, audit and ``(role, text)`` lines.

    Edit scripts that have consumed the same turns and end in the same role have the same continuations, so the
    higher-cost ones are pruned.
    """
    heap, best_by_state = [(0, "", 0, ())], {}
    while True:
        cost, audit, position, lines = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in lines)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        best_cost, best_audit = best_by_state.setdefault(
            (position, initials[-1:]), (cost, audit)
        )
        if cost > best_cost or not audit.startswith(best_audit):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        edits = [(2, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")]
        for role, text, fault in turns[position : position + 1]:
            edits.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                edits.append((bool(fault), "K", 1, [(role, text)]))
                edits += [
                    (2 + bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, new_lines in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    (*lines, *new_lines),
                ),
            )


def conversation_repairs(
    rows: Iterable[tuple],
) -> dict[int | None, tuple[tuple, tuple]]:
    """Return each conversation's report and repaired lines, given ``(conv_id, turn, role, text)`` rows."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        classified_turns, seen, turn_numbers = (
            [],
            set(),
            {turn for has_number, turn, *_ in turns if has_number},
        )
        for *_, role, text in sorted(turns):
            last_char = text.rstrip(string.whitespace)[-1:]
            faults = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            classified_turns.append(
                (role, text, next(filter(faults.get, faults), None))
            )
            seen.add((role, text))
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(fault == kind for *_, fault in classified_turns) for kind in faults
        ]
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(classified_turns)
        )
        cost, audit, lines = find_min_cost_repair(classified_turns)
        digest = sha256("\n".join(map(":".join, lines)).encode()).hexdigest()
        repairs[conv_id] = (
            gaps,
            *fault_counts,
            illegal_transitions,
            cost,
            audit,
            digest,
        ), lines
    return repairs
