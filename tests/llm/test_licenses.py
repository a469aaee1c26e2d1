import pandas as pd
import pytest

from quotemill.llm import queries
from quotemill.llm.license_templates import TEMPLATES, Template
from quotemill.llm.licenses import scan_licenses
from tests.llm.support import documents, random_text
from tests.support import collect_rows

RESERVED = "LicenseRef-All-Rights-Reserved"
MIT_TEXT = TEMPLATES[-1].wording


@pytest.fixture(scope="module")
def scan(spark):
    def scan_texts(*texts, **options):
        return [
            matches
            for _, matches in collect_rows(
                scan_licenses(documents(spark, enumerate(texts)), **options)
            )
        ]

    return scan_texts


def confirmed(findings):
    return [finding["license"] for finding in findings if finding["confirmed"]]


def test_uniquely_identifies_each_template_embedded_in_text(scan):
    texts = [
        f"{random_text(1, 80)}. {template.wording} {random_text(2, 80)}"
        for template in TEMPLATES
    ]
    for template, text, (finding,) in zip(TEMPLATES, texts, scan(*texts)):
        assert (finding["license"], finding["confirmed"], finding["similarity"]) == (
            template.license,
            True,
            1,
        )
        assert text[finding["start"] : finding["end"]] == template.wording[:-1]
        assert finding["saved_bytes"] > 0


def test_detects_each_standalone_template(scan):
    results = scan(*(template.wording for template in TEMPLATES))
    assert list(map(confirmed, results)) == [
        [template.license] for template in TEMPLATES
    ]


def test_tolerates_reformatting_and_reports_minor_edits(scan):
    ((finding,),) = scan(
        MIT_TEXT.replace("any person", "any party").upper().replace(", ", ",\n * ")
    )
    assert confirmed([finding]) == ["MIT"]
    assert (finding["missing_words"], finding["added_words"]) == (["person"], ["party"])


def test_substantive_edits_produce_unconfirmed_findings(scan):
    # These license texts are synthetic and deliberately altered for this test.
    results = scan(
        "Licensed under the Apache License, Version 1.1.",
        "This is not licensed under the MIT License.",
        MIT_TEXT.replace("hereby granted", "hereby not granted"),
    )
    assert [[finding["confirmed"] for finding in findings] for findings in results] == [
        [False]
    ] * 3


def test_distinguishes_creative_commons_notices_by_terms_and_version(scan):
    results = scan(
        "Text is available under CC BY-SA 3.0; further terms may apply.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License",
    )
    assert list(map(confirmed, results)) == [
        ["CC-BY-SA-3.0"],
        ["CC-BY-NC-SA-4.0"],
        ["CC-BY-ND-3.0"],
    ]


def test_detects_all_notices_in_long_text(scan):
    notice = "Copyright 2020. All rights reserved. Released under the MIT License."
    trailing_findings, repeated_findings = scan(
        f"{random_text(3, 200_000)}\n{notice}", f"{notice}\n" * 150
    )
    assert confirmed(trailing_findings) == [RESERVED, "MIT"]
    assert confirmed(repeated_findings) == [RESERVED, "MIT"] * 150


def test_handles_edge_case_rows(spark, scan):
    assert (
        scan(
            None,
            "",
            random_text(4),
            "A driving licence gives no rights to a parking place.",
            "licen",
        )
        == [[]] * 5
    )
    assert scan() == []
    duplicate_results = collect_rows(
        scan_licenses(documents(spark, [(None, "ALL RIGHTS RESERVED")] * 2))
    )
    assert [
        (doc_id, confirmed(findings)) for doc_id, findings in duplicate_results
    ] == [(None, [RESERVED])] * 2


def test_custom_templates_require_cue_and_break_ties_by_order(scan):
    custom_templates = [
        Template(name, "Share this freely with your colleagues.")
        for name in ("First", "Second")
    ]
    assert confirmed(
        scan(custom_templates[0].wording, templates=custom_templates, cues=["freely"])[
            0
        ]
    ) == ["First"]
    with pytest.raises(ValueError, match="No cue"):
        scan(templates=custom_templates)


def test_sample_corpus_matches_substring_search(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        RESERVED: "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    results = queries.detect_document_licenses(spark, sample_dir).toArrow().to_pandas()
    results = results.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), how="outer", validate="1:1"
    )
    texts = [" ".join(text.lower().split()) for text in results["text"]]
    expected = [
        ",".join(name for name, phrase in phrases.items() if phrase.lower() in text)
        for text in texts
    ]
    assert results["licenses"].tolist() == expected and any(expected)
