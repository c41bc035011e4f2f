"""License detection using prioritised regex rules.

Rules are prefiltered by keyword, so only the few whose keyword appears in a text are evaluated.
Overlapping detections are resolved by priority, then by containment.
The scan makes a single pass over the texts and needs no shuffle.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.batches import map_batches, slice_batches, select_texts
from hitmill.llm.license_rules import RULES, LicenseRule
from hitmill.llm.words import ALPHANUMERIC, split_words

_DETECTION_SCHEMA = (
    "struct<rule int, label string, confidence double, suppressed boolean,"
    " first_word long, last_word long, start long, end long>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect licenses and return (doc_id, n_words, detections, labels, score) for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters. `detections` lists every
    match in text order, with its `rule` index, that rule's `label` and `confidence`, a
    `suppressed` flag, its `first_word` and `last_word` indices, and its `start` and `end`
    character offsets, all zero-based. `labels` holds the sorted distinct labels of unsuppressed
    detections, and `score` is their maximum confidence.

    Null and empty texts have no words, detections or labels, and score 0. Texts are never
    truncated. Each row is scanned independently, even if its id is duplicated or null.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        scanner = LicenseScanner(rules)
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            yield batch["doc_id"], *zip(*map(scanner.scan, texts))

    schema = f"doc_id long, n_words long, detections array<{_DETECTION_SCHEMA}>"
    accepted = F.filter(
        "detections", lambda match: ~match.suppressed & match.label.isNotNull()
    )
    return map_batches(select_texts(docs), scan_partition, schema).withColumns(
        {
            "labels": F.array_sort(F.array_distinct(accepted["label"])),
            "score": F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)),
        }
    )


class RuleMatch(NamedTuple):
    """The first and last word indices of a match, and the index of its rule."""

    first: int
    last: int
    rule: int


class LicenseScanner:
    """Matches texts against license rules indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            self._gated[rule.keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and license detections for a UTF-8 text."""
        words = text.translate(ALPHANUMERIC).split()
        matches = self._matches(words)
        if not matches:
            return len(words), []
        accepted = self._resolve(matches)
        first_words, last_words, _ = np.array(matches).T
        spans = zip(
            *split_words(pa.array([text]), ALPHANUMERIC).spans(first_words, last_words)
        )
        detections = []
        for match, span in zip(matches, spans):
            first, last, rule_id = match
            rule = self._rules[rule_id]
            suppressed = match not in accepted
            detections.append(
                (rule_id, rule.label, rule.confidence, suppressed, first, last, *span)
            )
        return len(words), detections

    def _matches(self, words: list[bytes]) -> list[RuleMatch]:
        """Return all matches of the rules whose keyword is in `words`, sorted by position."""
        keywords = self._keywords.intersection(words)
        text = b" ".join([b"", *words, b""]) if keywords else b""
        raw_matches = [
            (*match.span(), rule_id)
            for keyword in keywords
            for rule_id in self._gated[keyword]
            for match in self._patterns[rule_id].finditer(text)
        ]
        if not raw_matches:
            return []
        starts, ends, rule_ids = zip(*raw_matches)
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        first_words = np.searchsorted(spaces, starts)
        last_words = np.searchsorted(spaces, ends) - 1
        return sorted(
            map(RuleMatch, first_words.tolist(), last_words.tolist(), rule_ids)
        )

    def _resolve(self, matches: list[RuleMatch]) -> set[RuleMatch]:
        """Resolve overlaps and return the unsuppressed matches.

        A match is suppressed if it overlaps an accepted match of higher priority or is contained
        in one of equal priority. Ties go to the earlier rule. Accepted matches never nest, so when
        they are sorted by start, a candidate only needs checking against its two neighbours.
        """

        def precedence_key(match: RuleMatch) -> tuple[int, int, int]:
            return (
                -self._rules[match.rule].priority,
                match.first - match.last,
                match.rule,
            )

        def suppresses(preferred: RuleMatch, match: RuleMatch) -> bool:
            if self._rules[preferred.rule].priority > self._rules[match.rule].priority:
                return preferred.first <= match.last and match.first <= preferred.last
            return preferred.first <= match.first and match.last <= preferred.last

        accepted: list[RuleMatch] = []
        for match in sorted(matches, key=precedence_key):
            idx = bisect_left(accepted, match)
            if not any(
                suppresses(other, match)
                for other in accepted[max(idx - 1, 0) : idx + 1]
            ):
                accepted.insert(idx, match)
        return set(accepted)
