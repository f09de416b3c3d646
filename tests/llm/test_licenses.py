"""Tests for license scanning on texts containing known license notices."""

import json
import random
import textwrap
from pathlib import Path

import pytest

from seedline.llm import jobs
from seedline.llm.license_templates import (
    APACHE,
    BSD_CONDITIONS,
    BSD_DISCLAIMER,
    GNU,
    MIT,
    TEMPLATES,
    LicenseTemplate,
)
from seedline.llm.licenses import LicenseScanner, scan_licenses
from tests.helpers import get_shared_data_dir, to_sorted_tuples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_shared_table,
)

BEFORE = make_random_text(1, 80) + ". "
AFTER = "\n" + make_random_text(2, 80)

# License files shipped with Debian: file name, license identifier and terms.
SYSTEM_LICENSES = """
    Apache-2.0 Apache-2.0 permissive, Artistic Artistic-1.0-Perl copyleft, BSD BSD-3-Clause permissive,
    CC0-1.0 CC0-1.0 public_domain, GFDL-1.2 GFDL-1.2 copyleft, GFDL-1.3 GFDL-1.3 copyleft, GPL-1 GPL-1.0 copyleft,
    GPL-2 GPL-2.0 copyleft, GPL-3 GPL-3.0 copyleft, LGPL-2 LGPL-2.0 copyleft, LGPL-2.1 LGPL-2.1 copyleft,
    LGPL-3 LGPL-3.0 copyleft, MPL-1.1 MPL-1.1 copyleft, MPL-2.0 MPL-2.0 copyleft
"""


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner()
    return lambda text: list(scanner.scan(text))


def test_identifies_every_template_with_correct_offsets(scan):
    for template in TEMPLATES:
        for prefix, suffix in (("", ""), (BEFORE, AFTER)):
            [(name, terms, start, end, _, wording, _, _)] = scan(
                prefix + template.text + suffix
            )
            assert (name, terms, wording) == (template.license, template.terms, "exact")
            assert (start, end) == (
                len(prefix),
                len(prefix + template.text.rstrip("./")),
            )


def test_ignores_case_line_wrapping_and_comment_markers(scan):
    comment = textwrap.indent(
        textwrap.fill(APACHE.upper().replace("HTTP", "HTTPS"), 60), " * "
    )
    assert [(finding[0], finding[5]) for finding in scan(comment)] == [
        ("Apache-2.0", "exact")
    ]


def test_reports_wording_changes(scan):
    [reworded] = scan(MIT.replace("AUTHORS", "MAKERS"))
    [altered] = scan(MIT.replace("and/or sell", "but not sell"))
    [unknown_version] = scan(GNU.format(name="GNU General Public License", version="7"))
    assert (reworded[0], *reworded[5:]) == ("MIT", "reworded", ["authors"], ["makers"])
    assert (altered[0], *altered[5:]) == (
        "MIT",
        "altered",
        ["and", "or"],
        ["but", "not"],
    )
    assert (unknown_version[1], unknown_version[5], unknown_version[7]) == (
        "copyleft",
        "altered",
        ["7"],
    )


@pytest.mark.parametrize(
    ("name", "identifier", "terms"),
    [line.split() for line in SYSTEM_LICENSES.split(",")],
)
def test_system_license_files_match_only_expected_license(
    scan, name, identifier, terms
):
    if not (path := Path("/usr/share/common-licenses") / name).exists():
        pytest.skip(f"this system has no {path}")
    findings = scan(path.read_text())
    assert {finding[:2] for finding in findings} == {(identifier, terms)}
    assert all(finding.wording != "altered" for finding in findings)


def test_full_license_suppresses_copyright_line_and_nested_mentions(scan):
    bsd = f"Copyright (c) Someone. All rights reserved.\n\n{BSD_CONDITIONS} {BSD_DISCLAIMER}"
    # Synthetic, shortened license text: only the heading and closing words come from the real license.
    heading = "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"
    body = "unlike the MIT License."
    full_text = f"{heading} {body} That's all there is to it! {bsd}"
    assert [finding.license for finding in scan(full_text)] == [
        "GPL-1.0",
        "BSD-2-Clause",
    ]
    assert [finding.license for finding in scan(f"{heading} {body}")] == [
        "GPL-1.0",
        "MIT",
    ]


@pytest.mark.parametrize(
    ("layout", "terms", "wording"),
    [
        ("{} Commercial use is prohibited.", "noncommercial", "altered"),
        ("For non-commercial use only.\n\n{}", "noncommercial", "altered"),
        ("{}\n\nIt may not be used in weapons.", "proprietary", "altered"),
        (
            "{} This file has no tests. Commercial use of other things is prohibited.",
            "permissive",
            "exact",
        ),
    ],
)
def test_adjacent_restriction_marks_license_as_altered(scan, layout, terms, wording):
    [finding] = scan(layout.format(MIT))
    assert (finding.license, finding.terms, finding.wording, bool(finding.added)) == (
        "MIT",
        terms,
        wording,
        wording != "exact",
    )


def test_template_ties_are_broken_by_strictest_terms():
    candidates = [("A", "copyleft"), ("B", "copyleft"), ("Z", "permissive")]
    scanner = LicenseScanner(
        [LicenseTemplate(*candidate, "Own License") for candidate in candidates]
    )
    assert [finding.license for finding in scanner.scan("own license")] == ["B"]


def test_compression_ranking_matches_exhaustive_template_comparison(scan, monkeypatch):
    rng = random.Random(0)
    notices = [
        f"{make_random_text(0, rng.randrange(40))} {template.text.replace(' any ', ' some ')}"
        for template in TEMPLATES
    ]
    texts = [" ".join(rng.sample(notices, 3)) for _ in range(25)]
    ranked_findings = [
        [finding._replace(saving=0) for finding in scan(text)] for text in texts
    ]
    monkeypatch.setattr("seedline.llm.licenses.WINNERS", len(TEMPLATES))
    monkeypatch.setattr(
        LicenseScanner,
        "_rank",
        lambda self, words, references: [(0, reference) for reference in references],
    )
    assert ranked_findings == [scan(text) for text in texts]


def test_incidental_license_keywords_produce_no_findings(scan):
    assert (
        scan(
            "A fishing license from MIT is no software warranty; all seats are reserved. cc by Friday"
        )
        == []
    )


def test_detects_all_consecutive_notices(scan):
    findings = scan(
        f"{MIT} All rights reserved. GPLv3, CC BY-NC-SA 3.0, CC BY 4.0.\n" * 8
    )
    expected = [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "GPL-3.0",
        "CC-BY-NC-SA-3.0",
        "CC-BY-4.0",
    ]
    assert [(finding[0], finding[5]) for finding in findings] == [
        (name, "exact") for name in expected
    ] * 8


def test_handles_edge_case_rows_and_reports_strictest_terms(spark):
    rows = [(1, f"MIT License {LONG_TEXT} CC BY-NC 4.0"), *EDGE_CASE_ROWS]
    actual = (
        scan_licenses(documents(spark, rows))
        .select("doc_id", "licenses", "terms")
        .collect()
    )
    assert actual == [
        (1, ["CC-BY-NC-4.0", "MIT"], "noncommercial"),
        *[(doc_id, [], None) for doc_id, _ in EDGE_CASE_ROWS],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_finds_notices_in_shared_documents(spark):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = dict(
        to_sorted_tuples(load_shared_table("documents").select(["doc_id", "text"]))
    )
    rows = jobs.license_findings(spark, get_shared_data_dir("sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.n_findings for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        assert row.licenses == ",".join(
            name for name, phrase in phrases.items() if phrase in text
        )
        for finding in json.loads(row.findings):
            assert (
                text[finding["start"] : finding["end"]] == phrases[finding["license"]]
            )
