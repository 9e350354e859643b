import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.license_texts import COMMON_LICENSES, Template
from starmart.llm.licenses import (
    LicenseScanner,
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from tests.llm.corpora import documents, edge_case_rows, generate_words

FILLER = " ".join(generate_words(random.Random(1), 300))


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(COMMON_LICENSES, 0.8)
    return lambda text: scanner.scan([text])[0]


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_patience_sorting_matches_brute_force(values):
    increasing = [
        seq
        for n in range(9)
        for seq in combinations(values, n)
        if list(seq) == sorted(seq)
    ]
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing and len(actual) == max(map(len, increasing))


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_is_common_subsequence(text, template):
    aligned = patience_alignment(text, template)
    assert all(text[a] == template[b] for a, b in aligned)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(aligned))
    assert len(patience_alignment(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    assert patience_alignment("x-a-y-a-z", "xayaz") == [
        (0, 0),
        (2, 1),
        (4, 2),
        (6, 3),
        (8, 4),
    ]


def test_each_template_matches_its_own_license(scan):
    for template in COMMON_LICENSES:
        (match,) = scan(f"{FILLER}\n{template.text.upper()}\n{FILLER}")
        assert (match.license, match.coverage) == (template.license, 1), template
        assert match.start == len(FILLER) + 1


def test_edited_and_reflowed_license_has_partial_coverage(scan):
    words = COMMON_LICENSES[0].text.split()
    words[10:14], words[40:40] = ["changed"], ["some", "more", "words"]
    (match,) = scan("\n * ".join(words))
    assert match.license == "MIT" and 0.9 < match.coverage < 1


@pytest.mark.parametrize("spelling", ["sub-license", "sublicence"])
def test_matches_spelling_variants(scan, spelling):
    (match,) = scan(COMMON_LICENSES[0].text.replace("sublicense", spelling))
    assert match.license == "MIT" and 0.98 < match.coverage < 1


@pytest.mark.parametrize(
    "name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"]
)
def test_detects_license_with_any_contiguous_fifth_replaced(scan, name):
    words = re.findall(
        r"\w+", next(t.text for t in COMMON_LICENSES if t.license == name)
    )
    span_len = len(words) // 5
    for start in range(len(words) - span_len + 1):
        edited = [
            *words[:start],
            *["xx"] * span_len,
            *words[start + span_len :],
        ]  # Synthetic edit.
        assert [
            match.license for match in scan(" ".join([FILLER, *edited, FILLER]))
        ] == [name]


def test_disclaimer_is_not_mistaken_for_bsd_third_clause(scan):
    disclaimer = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED"""
    matches = scan(f"{COMMON_LICENSES[2].text} {disclaimer} " * 2)
    assert [match.license for match in matches] == ["BSD-2-Clause"] * 2


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "She studied at MIT and got a driving license.",
        "All seats are reserved, rights or not.",
        " ".join(reversed(COMMON_LICENSES[0].text.split())),
    ],
)
def test_no_false_positives_on_similar_text(scan, text):
    assert scan(text) == []


def test_detects_all_adjacent_notices(scan):
    text = "Released under the MIT License. " * 3 + "Licensed under CC BY-NC 4.0. " * 2
    assert [match.license for match in scan(text)] == ["MIT"] * 3 + ["CC-BY-NC-4.0"] * 2


def test_reports_most_restrictive_license(spark):
    text = f"Released under the MIT License. {FILLER * 300} 😀 All rights\nreserved."
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert (row.license, row.terms) == ("All-Rights-Reserved", "proprietary")
    assert text[row.matches[1].start : row.matches[1].end] == "All rights\nreserved"


def test_rejects_template_missing_required_words():
    with pytest.raises(ValueError, match="Own"):
        LicenseScanner([Template("Own", "permissive", "Use it freely.", "acme")], 0.8)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = (
        scan_licenses(odd_docs)
        .select("license", "terms", "coverage", "matches")
        .collect()
    )
    assert rows == [(None, None, 0.0, [])] * len(edge_case_rows())
    assert scan_licenses(no_docs).collect() == []


def test_query_finds_documents_with_license_mentions(spark, medium_data, duck):
    matched_df = queries.license_matches(spark, medium_data).filter(
        "license IS NOT NULL"
    )
    predicate = "regexp_matches(text, '[Ll]icense|rights reserved')"
    expected_sql = f"SELECT doc_id FROM documents WHERE {predicate}"
    assert sorted(matched_df.select("doc_id").collect()) == sorted(duck(expected_sql))
