import textwrap
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
import pytest

from footfall.llm.licence_catalogue import known_digests, known_licences
from footfall.llm.licences import canonical_digests, scan_licences
from footfall.llm.queries import document_licences
from tests.llm.corpora import (
    make_frame,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)

# Location of the full licence texts on Debian-based systems, and the SPDX id of each file.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
SYSTEM_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def read_licence_text(spdx: str) -> str:
    return (files("footfall.llm") / "licence_texts" / f"{spdx}.txt").read_text()


def test_no_two_licences_share_a_digest():
    ids, _, texts = zip(*known_licences())
    (digests,) = canonical_digests(pa.array(texts))
    licence_digests = {
        (spdx, text_digests[0].hex()) for spdx, text_digests in zip(ids, digests)
    }
    licence_digests |= {(spdx, digest) for spdx, _, digest in known_digests()}
    assert len(licence_digests) == len({digest for _, digest in licence_digests})


def test_long_licences_match_by_digest_with_and_without_appendix(spark):
    if not all((SYSTEM_LICENCES / name).exists() for name in SYSTEM_FILES):
        pytest.skip(f"the licence texts are not in {SYSTEM_LICENCES}")
    cases = []
    for name, spdx in SYSTEM_FILES.items():
        text = (SYSTEM_LICENCES / name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        # The appended clause is fictitious.
        cases += [
            (text, spdx),
            (terms.upper().replace("LICENSE ", "LICENCE "), spdx),
            (text + "Not on Sundays.", None),
        ]
    docs = make_frame(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    assert [row.licence for row in sorted(scan_licences(docs).collect())] == [
        spdx for _, spdx in cases
    ]


def test_spdx_tag_matches_only_a_single_licence_id(spark):
    texts = [
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;",
        "# SPDX-License-Identifier: MIT AND Unknown",
    ]
    result = scan_licences(make_frame(spark, list(enumerate(texts))))
    assert collect_sorted(result) == [
        (0, None, ["GPL-2.0-or-later"], "copyleft"),
        (1, None, [], None),
    ]


def test_matching_ignores_formatting_and_spelling_but_rejects_altered_terms(spark):
    # The copyright holders are fictitious, and the licences are altered on purpose.
    mit = read_licence_text("MIT")
    bsd = (
        read_licence_text("BSD-3-Clause").replace("HOLDER", "OWNER").replace("1.", "*")
    )
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace("NONINF", "non-inf")
        .replace(" and ", " & ")
    )
    header = textwrap.indent(
        "© 2020 Some One\n\n" + read_licence_text("Apache-2.0"), "# ", lambda line: True
    )
    cases = [
        (
            "The MIT Licence (MIT)\n\nCopyright (c) 2019 Some One\n\n"
            + textwrap.fill(respelled.upper(), 25),
            "MIT",
        ),
        ("Copyright 2001 Firm\r\nAll rights reserved.\r\n" + bsd, "BSD-3-Clause"),
        ("Distributed under the terms of the GNU GPLv2 or later", "GPL-2.0-or-later"),
        (mit + "The Software shall be used for Good, not Evil.", None),
        (mit.replace("without restriction", "with restriction"), None),
        ("This is not released under the MIT License.", None),
    ]
    texts = [text for text, _ in cases] + [
        header + "\nprint(1)\nLicensed under CC BY-NC 4.0.\nprint(2)"
    ]
    rows = sorted(scan_licences(make_frame(spark, list(enumerate(texts)))).collect())
    assert [(row.licence, row.licences) for row in rows[:-1]] == [
        (spdx, [spdx] if spdx else []) for _, spdx in cases
    ]
    assert rows[-1][1:] == (None, ["Apache-2.0", "CC-BY-NC-4.0"], "restricted")


def test_query_finds_all_notices_found_by_exact_line_match(spark, large_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    licences_by_doc = dict(
        document_licences(spark, large_dir).select("doc_id", "licences").collect()
    )
    for doc in spark.read.parquet(f"{large_dir}/documents.parquet").collect():
        assert {
            notices[line] for line in doc.text.split("\n") if line in notices
        } <= set(licences_by_doc[doc.doc_id])
        assert not licences_by_doc[doc.doc_id] or "license" in doc.text.lower()


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    catalogue_rows = [
        ("B", "in-house", "Ours."),
        ("A", "permissive", "ours"),
        ("A", "permissive", "ours"),
        ("C", None, None),
    ]
    catalogue = make_frame(
        spark,
        [*catalogue_rows, ("L", "copyleft", long_text)],
        "licence string, family string, text string",
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?\n\n"),
        (None, "OURS"),
        (None, "OURS"),
        (4, long_text),
        (4, long_text + "more"),
    ]
    docs = with_conflicting_columns(make_frame(spark, rows))
    no_match = (None, [], None)
    assert collect_sorted(scan_licences(docs, catalogue)) == sort_rows(
        [
            (1, *no_match),
            (2, *no_match),
            (3, *no_match),
            (4, *no_match),
            (4, "L", ["L"], "copyleft"),
        ]
        + [(None, "A", ["A", "B"], "in-house")] * 2
    )
    assert scan_licences(docs.limit(0)).collect() == []
    assert scan_licences(docs, catalogue.limit(0)).where("family IS NOT NULL").isEmpty()
