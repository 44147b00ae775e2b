"""Test the pruned licence search against brute force, and the built-in templates."""

from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from faregate.llm.licence_templates import TEMPLATES, Template
from faregate.llm.licences import LicenceMatcher, scan_licences
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted_rows


def detect_licence_names(*texts: str) -> list[list[str]]:
    matches_per_text = LicenceMatcher(TEMPLATES).scan(pa.array(texts))
    return [[match.licence for match in matches] for matches in matches_per_text]


def test_pruned_search_matches_brute_force():
    rng = Random(0)
    template_words = [f"w{i}" for i in range(24)]
    matcher = LicenceMatcher([Template("L", " ".join(template_words))], 0.7)
    template_bigrams = set(pairwise(template_words))
    outcomes = set()
    for _ in range(300):
        words = [
            *rng.choices(template_words, k=6),
            *template_words,
            *rng.choices(template_words, k=6),
        ]
        for _ in range(rng.randrange(10)):
            index = rng.randrange(len(words))
            replacements = rng.choices("xyz", k=rng.randrange(3))
            words[index : index + rng.randrange(3)] = replacements
        span_bigrams = (
            set(pairwise(words[a:b])) for a, b in combinations(range(len(words) + 1), 2)
        )
        best_dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )
        [matches] = matcher.scan(pa.array([" ".join(words)]))
        assert [match.dice for match in matches] == pytest.approx(
            [best_dice] if best_dice >= 0.7 else []
        )
        outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_identifies_each_template_embedded_in_longer_text():
    texts = (
        f"{generate_text(1)}\n{template.text}\n{generate_text(2)}"
        for template in TEMPLATES
    )
    assert detect_licence_names(*texts) == [
        [template.licence] for template in TEMPLATES
    ]


def test_matches_wording_variants_without_false_positives():
    reworded = TEMPLATES[0].text.replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "A MADE-UP FIRM"
    )
    assert detect_licence_names(
        "\n".join(f" * {line}" for line in reworded.lower().splitlines()),
        "RELEASED UNDER THE\nmit licence",
        "Licensed under the GNU General Public License, version 9.",
        "He was released under the terms of the agreement and kept all rights.",
    ) == [["MIT"], ["MIT"], [], []]


def test_scan_returns_all_licences_with_offsets(spark):
    texts = [
        f"All rights reserved. {generate_text(0, 50_000)} Licensed under CC BY-NC 4.0.",
        "All rights",
    ]
    scanned_df = scan_licences(make_documents_df(spark, [*texts, "reserved", None]))
    assert collect_sorted_rows(scanned_df.select("doc_id", "licences")) == [
        (
            0,
            [
                ("CC-BY-NC-4.0", 1.0, 50_003, 7),
                ("LicenseRef-All-Rights-Reserved", 1.0, 0, 3),
            ],
        ),
        (1, []),
        (2, []),
        (3, []),
    ]
