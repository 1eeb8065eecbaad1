"""Check the filtered license join against a brute-force comparison of blocks and templates."""

import random
from collections import defaultdict
from itertools import product

import pytest

from tablesync.llm import licenses
from tablesync.llm.licenses import LicenseTemplate, scan_licenses, split_words
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_by_key, sort_nulls_first, rows


def reference_notice_matches(text, templates, threshold):
    words = split_words(text or "")
    best_scores = defaultdict(float)
    stride = max(len(split_words(template.text)) for template in templates)
    matches = []
    for label, family, template_text in templates:
        template_words = set(split_words(template_text))
        for start in range(0, len(words), stride):
            containment = len(
                template_words.intersection(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                matches.append((family, label, start, containment))
    for family, label, start, containment in matches:
        if containment == max(
            score
            for f, _, offset, score in matches
            if f == family and abs(offset - start) <= stride
        ):
            best_scores[family, label] = max(best_scores[family, label], containment)
    return sorted(
        {(label, containment) for (_, label), containment in best_scores.items()}
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(2)
    templates = [
        LicenseTemplate(f"t{n}", f"f{n % 9}", generate_text(rng, 3 + n, 45))
        for n in range(12)
    ]
    content = [(n, generate_text(rng, rng.randrange(80), 60), "s") for n in range(300)]
    content += EDGE_CASE_DOCUMENTS
    actual = scan_licenses(
        documents(spark, content), templates, {}, threshold
    ).collect()
    expected = [
        (doc_id, reference_notice_matches(text, templates, threshold))
        for doc_id, text, _ in content
    ]
    assert sum(bool(notices) for _, notices in expected) > 10
    assert sort_nulls_first(
        (row.doc_id, list(map(tuple, row.notices))) for row in actual
    ) == sort_nulls_first(expected)


def test_returns_each_matching_block_once_with_word_offsets(spark):
    rng = random.Random(3)
    templates = [
        LicenseTemplate(f"t{n}", "f", generate_text(rng, 4 + n, 30)) for n in range(7)
    ]
    content = [(n, generate_text(rng, rng.randrange(90), 40), "s") for n in range(150)]
    content += EDGE_CASE_DOCUMENTS + content[:20]
    expected = []
    for doc_id, text, _ in content:
        words = split_words(text or "")
        for start, (label, _, template_text) in product(
            range(0, len(words), 10), templates
        ):
            block = words[start : start + 20]
            template_words = set(template_text.split())
            if (
                containment := len(template_words.intersection(block))
                / len(template_words)
            ) >= 0.7:
                expected.append(
                    (doc_id, start, start + len(block) - 1, label, "f", containment)
                )
    assert len(expected) > 50
    blocks_df = licenses.find_license_blocks(documents(spark, content), templates, 0.7)
    assert rows(blocks_df) == sort_nulls_first(expected)


def test_detects_notices_when_wrapped_reworded_or_after_long_text(spark):
    cases = {
        "# Licensed under the Apache\n# License, Version 2.0 (the 'License');": [
            "apache-2.0"
        ],
        "Permission is granted, free of charge, to any person who obtains a copy of this software "
        "and associated documentation files": ["mit"],
        f"{LONG_TEXT} Released under the MIT License.": ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "The dog was released under the bridge, mit Freude.": [],
    }
    docs_df = documents(spark, [(n, text, "s") for n, text in enumerate(cases)])
    assert collect_by_key(scan_licenses(docs_df), "doc_id", "notices.label") == dict(
        enumerate(cases.values())
    )


def test_better_match_does_not_suppress_distant_notice_in_same_family(spark):
    exact = "Licensed under CC BY 4.0"
    reworded = "Shared under CC BY-NC 4.0"
    two_notice_docs = [
        (n, f"{'word ' * n}{exact} {'word ' * 70}{reworded}", "s") for n in range(25)
    ]
    one_notice_docs = [(25 + n, f"{'word ' * n}{exact}", "s") for n in range(25)]
    actual = collect_by_key(
        scan_licenses(documents(spark, two_notice_docs + one_notice_docs)),
        "doc_id",
        "notices.label",
    )
    assert actual == {
        n: ["cc-by", "cc-by-nc"] if n < 25 else ["cc-by"] for n in range(50)
    }


def test_matches_every_phrase_occurrence_on_word_boundaries_only(spark):
    text = "CC-BY cc\n\nby; ALL rights_reserved, écc by, cc byte, general public"
    scanned_df = scan_licenses(documents(spark, [(1, text, "s")]), templates=[])
    assert rows(scanned_df, "n_words", "phrases.label", "phrases.word") == [
        (13, ["cc-by", "cc-by", "reserved"], [0, 2, 4])
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, []), licenses.TEMPLATES).isEmpty()
