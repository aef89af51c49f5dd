"""Tests for license detection using synthetic documents with exact and modified license text."""

from __future__ import annotations

import random
import re
import textwrap
from importlib.resources import files

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.alignment import GAP, MATCH, MISMATCH, banded_local_align
from tallyhouse.llm.license_templates import load_common_templates
from tallyhouse.llm.licenses import LicenseIndex, winnow
from tallyhouse.llm.queries import document_licenses
from tests.llm.support import random_words

WORD_LISTS = st.lists(st.integers(0, 3), min_size=1, max_size=15)


@pytest.fixture(scope="module")
def index():
    return LicenseIndex(load_common_templates(), min_coverage=0.6)


def template_text(template):
    return re.sub(r"[][]", "", template.text).strip(" \n./")


def license_template_text(name):
    return template_text(
        next(
            template for template in load_common_templates() if template.license == name
        )
    )


def read_license_text(name):
    return (files("tallyhouse.llm") / "license_texts" / f"{name}.txt").read_text(
        "utf-8"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_LISTS, WORD_LISTS, st.integers(-15, 15), st.integers(0, 12))
def test_banded_alignment_matches_reference_within_band(
    template, text, band_start, band_width
):
    scores = {}
    for row, word in enumerate(template):
        for column in range(
            max(row + band_start, 0), min(row + band_start + band_width + 1, len(text))
        ):
            match_score = MATCH if word == text[column] else MISMATCH
            best_neighbor = max(
                scores.get((row - 1, column), 0), scores.get((row, column - 1), 0)
            )
            scores[row, column] = max(
                0,
                best_neighbor + GAP,
                scores.get((row - 1, column - 1), 0) + match_score,
            )
    alignment = banded_local_align(
        np.array(template), np.array(text), band_start, band_start + band_width
    )
    assert alignment.score == max(scores.values(), default=0)
    assert all(
        template[row] == text[column] for row, column in alignment.matched.items()
    )
    assert list(alignment.matched.values()) == sorted(set(alignment.matched.values()))


def test_winnow_selects_rightmost_minimum_per_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, 4).tolist() == [3, 6, 8, 11, 15]


def test_each_template_matches_only_itself_with_full_coverage(index):
    for template in load_common_templates():
        text = template_text(template)
        matches = index.scan(f"Ünrelated 🙂 words. {text}. More words")
        assert matches == [(template.license, template.form, 1.0, 19, 19 + len(text))]


def test_unlicense_matches_as_full_text_and_its_prefix_as_header(index):
    text = license_template_text("Unlicense")
    assert "our heirs and successors" in text and "WITHOUT WARRANTY OF ANY KIND" in text
    assert index.scan(text) == [("Unlicense", "text", 1.0, 0, len(text))]
    (match,) = index.scan(text[: text.index("In jurisdictions")])
    assert match[:3] == ("Unlicense", "header", 1.0)


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"],
)
def test_reports_coverage_and_span_for_long_license(index, name):
    text = read_license_text(name)
    words = list(re.finditer(r"\w+", text))
    assert index.scan(text) == [(name, "text", 1.0, words[0].start(), words[-1].end())]
    altered = [
        "zzz" if position % 20 == 19 else word[0] for position, word in enumerate(words)
    ]
    altered[300:300] = random_words(random.Random(2), 60)
    (match,) = index.scan(" ".join(altered))
    assert match[:3] == (name, "text", pytest.approx(0.95, abs=0.01))


def test_variant_of_long_license_is_not_a_full_text_match(index):
    text = read_license_text("GPL-3.0").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    assert "text" not in [match.form for match in index.scan(text)]


def test_scan_ignores_case_comment_markers_and_spelling_variants(index):
    lines = textwrap.wrap(
        license_template_text("Apache-2.0").upper().replace("LICENSE ", "LICENCE "), 50
    )
    (match,) = index.scan("\n".join(f" * {line}" for line in lines))
    assert match[:3] == ("Apache-2.0", "header", 1.0)


def test_edits_and_truncation_reduce_coverage_proportionally(index):
    words = re.findall(r"\w+", license_template_text("MIT"))
    altered = [
        word if position % 10 else "other" for position, word in enumerate(words)
    ]
    altered[50:50] = random_words(random.Random(1), 12)
    (match,) = index.scan(" ".join(altered))
    assert (match.license, match.coverage) == ("MIT", pytest.approx(0.9, abs=0.01))
    (match,) = index.scan(" ".join(words[:120]))
    assert match.coverage == 120 / len(words)
    assert index.scan(" ".join(words[:60])) == []


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "Licensed under CC BY-XY 4.0.",
        "All rights of way are reserved for buses.",
        "The pharmacy was licensed under the laws of the state.",
    ],
)
def test_similar_phrases_do_not_match(index, text):
    assert index.scan(text) == []


def test_finds_all_consecutive_notices(index):
    matches = index.scan(
        "All rights reserved. " * 50 + "Released under the MIT License.\n" * 2
    )
    assert [match.license for match in matches] == ["All-Rights-Reserved"] * 50 + [
        "MIT"
    ] * 2
