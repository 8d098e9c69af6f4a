"""The built-in licence catalogue: full texts, standard file headers, one-line notices and SPDX tags."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Ordered from least to most restrictive.
FAMILIES = ("public-domain", "permissive", "copyleft", "restricted")

# Maps each SPDX ID to the names used for it in licence notices.
_LICENCE_ALIASES = {
    "MIT": ["MIT", "Expat"],
    "ISC": ["ISC"],
    "0BSD": ["0BSD", "Zero-Clause BSD", "BSD Zero Clause"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "Zlib": ["zlib"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
}
# Each entry is (SPDX ID prefix, versions, names).
_VERSIONED_LICENCES = [
    ("Apache", ["2.0"], ["Apache", "Apache License"]),
    ("MPL", ["1.1", "2.0"], ["MPL", "Mozilla Public License"]),
    ("EPL", ["1.0", "2.0"], ["EPL", "Eclipse Public License"]),
    ("GPL", ["2.0", "3.0"], ["GPL", "GNU GPL", "GNU General Public License"]),
    ("LGPL", ["2.1", "3.0"], ["LGPL", "GNU LGPL", "GNU Lesser General Public License"]),
    ("AGPL", ["3.0"], ["AGPL", "GNU AGPL", "GNU Affero General Public License"]),
    ("GFDL", ["1.2", "1.3"], ["GFDL", "GNU FDL", "GNU Free Documentation License"]),
]
# Maps the phrase after a GNU licence version to its SPDX ID suffix.
_GNU_SUFFIXES = {
    "": "-only",
    " only": "-only",
    " or later": "-or-later",
    " or any later version": "-or-later",
}
# Creative Commons licences and the full names of their terms.
_CC_LICENCES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Canonical digests of long licences: one for the full text and, if it has an appendix, one for the terms alone.
_LONG_LICENCE_DIGESTS = {
    "Apache-2.0": [
        "0f8ddda6f04cb1fdd8f8aab255d365c0",
        "1057dffd89ffc60d5d06831927537a6b",
    ],
    "Artistic-1.0-Perl": ["e6d4b2216e7b94f78e35763deaf6983f"],
    "CC0-1.0": ["d474f3f24b9d3daddc2a367042d3a65f"],
    "GFDL-1.2-only": ["1a94183114055bcc2010d6be26f41c20"],
    "GFDL-1.3-only": ["6f400dbadbdcdd05c671a1b5c8a5a8bd"],
    "GPL-1.0-only": [
        "6196a2634fb8ff821cb0edb15f754642",
        "b6a067358195fcd2b76ff5cdf954c4dd",
    ],
    "GPL-2.0-only": [
        "94d5640a3f5bb6332776c300712eab54",
        "70ccf5b10cce13ce1a2f93fc3f0cef2d",
    ],
    "GPL-3.0-only": [
        "fd1f83ffc9d096f13604a32dce3a72d9",
        "185f5d176246c93dbf011b9548667da7",
    ],
    "LGPL-2.0-only": [
        "88ba7fd39c0221a8ed87d2953a858005",
        "8f64fecd73aea16bf4be825a39679e27",
    ],
    "LGPL-2.1-only": [
        "f1471c03b27dfbe0996a28424e4f8133",
        "5b8d6a8249f71901023a037ccd44fb02",
    ],
    "LGPL-3.0-only": ["ee8f58efa617eb40514e450f6d1ff0d6"],
    "MPL-1.1": ["24c3efc2027b4446bdf09d0ba29a341f"],
    "MPL-2.0": ["db76659f4d7cad807d38ece0dcb2364f"],
}


def known_licences() -> list[tuple[str, str, str]]:
    """Return (SPDX ID, family, text) rows, one for each text variant of each licence."""
    names = list(_iter_licence_names())
    rows = [
        (spdx_id, f"Licensed under {name}{suffix}")
        for spdx_id, name in names
        for suffix in ("", " License")
    ]
    rows += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(names) | _LONG_LICENCE_DIGESTS
    ]
    for file in (files(__package__) / "licence_texts").iterdir():
        spdx_id, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        aliases = [name for candidate_id, name in names if candidate_id == spdx_id]
        titles = [title for name in aliases for title in _title_variants(name)]
        rows += [(spdx_id, f"{title}\n{text}") for title in ("", *titles)]
    return [(spdx_id, _classify_family(spdx_id), text) for spdx_id, text in rows]


def known_digests() -> list[tuple[str, str, str]]:
    """Return (SPDX ID, family, canonical hex digest) rows for licences whose texts are not bundled."""
    return [
        (spdx_id, _classify_family(spdx_id), digest)
        for spdx_id, digests in _LONG_LICENCE_DIGESTS.items()
        for digest in digests
    ]


def _title_variants(name: str) -> list[str]:
    return [f"{name} License", f"The {name} License", f"The {name} License ({name})"]


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    for spdx_id, names in _LICENCE_ALIASES.items():
        yield from product([spdx_id], names)
    for prefix, versions, names in _VERSIONED_LICENCES:
        suffixes = _GNU_SUFFIXES if names[-1].startswith("GNU") else {"": ""}
        for version, name, suffix in product(versions, names, suffixes):
            for separator, number in product(
                (" ", "v", " v", " v. ", " version "),
                {version, version.removesuffix(".0")},
            ):
                yield f"{prefix}-{version}{suffixes[suffix]}", f"{name}{separator}{number}{suffix}"
    for terms, (version, scope) in product(_CC_LICENCES, _CC_VERSIONS.items()):
        full_name = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in terms.split("-")
        )
        for name, suffix in product(
            (f"CC {terms}", f"Creative Commons {terms}", full_name), ("", f" {scope}")
        ):
            yield f"CC-{terms}-{version}", f"{name} {version}{suffix}"


def _classify_family(spdx_id: str) -> str:
    parts = set(spdx_id.split("-"))
    if parts & {"NC", "ND"}:
        return "restricted"
    if parts & {"GPL", "LGPL", "AGPL", "GFDL", "MPL", "EPL", "SA"}:
        return "copyleft"
    return "public-domain" if parts & {"CC0", "Unlicense"} else "permissive"
