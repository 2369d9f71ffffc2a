import re

import pytest

from assaylake.llm import queries
from assaylake.llm.license_scan import compute_num_bands, scan_licenses
from assaylake.llm.license_texts import standard_templates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    corpus_from_texts,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows_of

TEMPLATES = standard_templates()
MIT_GRANT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def containment(template: str, text: str) -> float:
    template_bigrams, text_bigrams = (
        set(zip(words, words[1:])) for words in (tokenize(template), tokenize(text))
    )
    return len(template_bigrams & text_bigrams) / len(template_bigrams)


def test_num_bands_is_minimal_for_target_recall():
    num_bands = compute_num_bands(0.8, 0.999)
    collision_prob = (0.8 / 1.2) ** 3
    assert (
        (1 - collision_prob) ** num_bands
        <= 0.001
        < (1 - collision_prob) ** (num_bands - 1)
    )
    assert compute_num_bands(1.0, 0.999) == 1


@pytest.mark.parametrize("entries_per_pass", [1_000_000, 2500])
def test_each_template_matches_its_license_at_any_offset(spark, entries_per_pass):
    texts = [
        f"{generate_prose(doc_id, doc_id % 23)}\n{template.upper()}\n{generate_prose(doc_id, doc_id % 3)}"
        for doc_id, (_, template) in enumerate(TEMPLATES)
    ]
    matches = scan_licenses(
        corpus_from_texts(spark, texts), entries_per_pass=entries_per_pass
    )
    expected = [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)]
    assert rows_of(matches, "doc_id", "license", "containment") == expected


def test_edited_templates_match_iff_containment_meets_threshold(spark):
    texts = [
        f"{generate_prose(seed, seed)} {mutate_text(MIT_GRANT, seed, seed % 25)} end"
        for seed in range(150)
    ]
    scores = [containment(MIT_GRANT, text) for text in texts]
    expected = [(doc_id, score) for doc_id, score in enumerate(scores) if score >= 0.8]
    matches = scan_licenses(corpus_from_texts(spark, texts), [("MIT", MIT_GRANT)])
    assert 50 < len(expected) < 140
    assert rows_of(matches, "doc_id", "containment") == expected


def test_handles_edge_case_rows(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    rows = [(10 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (
            1,
            f"{generate_prose(1, 100_000)} All rights reserved. Released under the MIT License",
        ),
        *[(2, "All rights reserved")] * 2,
        (None, "all\nrights — reserved"),
        (3, f"all rights {generate_prose(2)} rights reserved"),
        (4, "Licensed under the GNU General Public License, version 9"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    matches = rows_of(scan_licenses(docs), "doc_id", "license")
    assert matches == [(1, reserved), (1, "MIT"), (2, reserved), (None, reserved)]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_keeps_tied_matches_and_rejects_short_templates(spark):
    docs = corpus_from_texts(spark, ["free for all"])
    equivalent_templates = [("A", "Free for all"), ("B", "free, for all")]
    assert rows_of(scan_licenses(docs, equivalent_templates), "license") == [
        ("A",),
        ("B",),
    ]
    with pytest.raises(ValueError, match="fewer than three words"):
        scan_licenses(docs, [("A", "public domain")])


def test_query_matches_substring_search(spark, data_dir):
    normalized_templates = [
        (name, f" {' '.join(tokenize(text))} ") for name, text in TEMPLATES
    ]
    expected = set()
    for doc_id, text in run_corpus_sql(
        data_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        normalized_text = f" {' '.join(tokenize(text))} "
        expected.update(
            (doc_id, name)
            for name, template in normalized_templates
            if template in normalized_text
        )
    result = queries.license_matches(spark, data_dir)
    assert expected and rows_of(result, "doc_id", "license") == sorted(expected)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result))
