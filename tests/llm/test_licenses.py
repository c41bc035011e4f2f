"""Tests for license scanning. The notices are synthetic test data and grant no license."""

import random
import re

import pyarrow.parquet as pq
import pytest

from hitmill.llm.license_rules import RULES, LicenseRule
from hitmill.llm.licenses import LicenseScanner, scan_licenses
from hitmill.llm.queries import license_findings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df

LICENSE_NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
    "see http://www.apache.org/licenses/LICENSE-2.0": {"apache-2.0"},
    "This is licensed under the GNU General\nPublic License, version 3.": {"gpl-3.0"},
    "GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "GNU Affero General Public License": {"agpl"},
    "the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version.": {
        "gpl-2.0-or-later"
    },
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "SPDX-License-Identifier: Frobnitz": {"unknown-license"},
    "CC BY-NC-SA 4.0, photos CC BY 4.0": {"cc-by-nc-sa", "cc-by"},
    "Creative Commons Attribution-NonCommercial-NoDerivatives": {"cc-by-nc-nd"},
    "https://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa"},
    "Copyright (c) 2020 Nobody. Tous droits réservés.": {
        "copyright",
        "all-rights-reserved",
    },
    "Redistribution and use in source and binary forms, with": {"bsd"},
    "It is not licensed under the MIT license.": set(),
    "Er kam mit dem Zug; I submit license plates to an Apache.": set(),
}
LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def find_active_matches(scanner, text):
    return [match for match in scanner.scan(text.encode())[1] if not match[3]]


@pytest.mark.parametrize("notice", LICENSE_NOTICES)
def test_most_specific_rule_determines_license(notice):
    assert {
        match[1] for match in find_active_matches(LicenseScanner(RULES), notice)
    } - {None} == LICENSE_NOTICES[notice]


def generate_matching_text(pattern, rng):
    """Generate a random string that matches a rule's pattern."""

    def choose_alternative(match):
        return rng.choice([*match[1].split("|"), *[""] * bool(match[2])])

    pattern = f"(?:{pattern})"
    while "(" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\?|\{0,6\}\?)?", choose_alternative, pattern)
    pattern = re.sub(r"\[(.).*?\]", r"\1", pattern.replace("[^ ]+", "x"))
    return re.sub(r"(.)(\?)", choose_alternative, pattern)


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(1)
    scanner = LicenseScanner(RULES)
    assert len(set(RULES)) == len(RULES) > 250
    for rule_id, rule in [*enumerate(RULES)] * 10:
        text = generate_matching_text(rule.pattern, rng)
        assert rule_id in [match[0] for match in scanner.scan(text.encode())[1]], text


def test_suppression_matches_brute_force():
    rng = random.Random(1)
    phrases = [" ".join(rng.choices("ab", k=rng.randint(1, 5))) for _ in range(14)]
    rules = [
        LicenseRule("x", phrase[0], phrase, rng.randrange(3), 1.0) for phrase in phrases
    ]
    scanner = LicenseScanner(rules)
    for _ in range(300):
        text = " ".join(rng.choices("abc", k=30))
        matches = [
            (match[0], match[4], match[5]) for match in scanner.scan(text.encode())[1]
        ]
        expected = []
        for rule_id, first, last in sorted(
            matches, key=lambda m: (-rules[m[0]][3], m[1] - m[2], m)
        ):
            if not any(
                (
                    start <= last
                    and first <= end
                    and rules[other_id].priority > rules[rule_id].priority
                )
                or (start <= first and last <= end)
                for other_id, start, end in expected
            ):
                expected.append((rule_id, first, last))
        assert {
            (match[0], match[4], match[5])
            for match in find_active_matches(scanner, text)
        } == set(expected)


def test_detections_include_offsets_and_suppressed_matches(spark):
    text = "é🌱 " * 200_000 + "the APACHE-License 2.0!"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    actual = {
        (text[d.start : d.end], d.first_word, d.suppressed) for d in row.detections
    }
    assert actual == {
        ("APACHE-License", 200_001, True),
        ("APACHE-License 2.0", 200_001, False),
    }
    assert (row.labels, row.score) == (["apache-2.0"], 0.9)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (3, "..."), (None, "GPLv3"), (4, "WTFPL"), (4, "WTFPL")]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    actual = collect_sorted_by_id(
        scan_licenses(docs_df).select("doc_id", "n_words", "labels", "score")
    )
    unmatched_rows = [(doc_id, 0, [], 0) for doc_id in (1, 2, 3)]
    assert actual == [
        (None, 1, ["gpl-3.0"], 0.9),
        *unmatched_rows,
        *[(4, 1, ["wtfpl"], 0.9)] * 2,
    ]
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_query_counts_all_license_family_occurrences(spark, sample_dir, tmp_path):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        *LICENSE_NOTICES,
        None,
        "mit license MIT_license mit  license general public licenses",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts, collect_sorted_by_id(license_findings(spark, str(tmp_path))), strict=True
    ):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        occurrences = {
            i: label
            for phrase, label in LICENSE_FAMILIES.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + len(phrase.split())] == phrase.split()
        }
        bounds = min(occurrences, default=None), max(occurrences, default=None)
        assert row[1:6] == (
            len(words),
            len(occurrences),
            *bounds,
            ",".join(sorted({*occurrences.values()})),
        )
        assert set(occurrences.values()) <= set(row.labels.split(","))
