"""Sentence patterns and ordered matching rules for identifying common licenses.

A sentence pattern is a regex matched against whole words of a normalized sentence: lowercased,
using the spelling "license", with punctuation collapsed to one space except for dots in numbers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

# Ordered from most to least restrictive. "reserved" comes last, since it only applies when no
# license is granted.
CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "unknown",
    "permissive",
    "public_domain",
    "reserved",
)


@dataclass(frozen=True)
class LicenseRule:
    """A license (by SPDX identifier, if it has one) and the sentence sequence identifying it."""

    license: str
    category: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class LicenseCatalog:
    """Patterns keyed by sentence ID (first match wins) and the rules that reference them."""

    sentences: Mapping[str, str]
    rules: tuple[LicenseRule, ...]


_LICENSED_PATTERN = (
    "(?:(?:licensed|released|distributed|published|provided|available) under"
    "|(?:under|subject to) the terms of|governed by|spdx license identifier)"
)
_NOTICE_PREFIX_PATTERN = f"{_LICENSED_PATTERN} (?:the terms of )?+(?:the |this |an? )?+"

# GNU licenses: category, name pattern and versions.
_GNU_LICENSES = {
    "AGPL": ("copyleft", "affero general public license|agpl", ("3.0",)),
    "LGPL": (
        "weak_copyleft",
        "(?:lesser|library) general public license|lgpl",
        ("2.1", "3.0"),
    ),
    "GPL": ("copyleft", "general public license|gpl", ("2.0", "3.0")),
}

# Creative Commons licenses, longest names first, and the patterns for their elements.
_CREATIVE_COMMONS = {
    "BY-NC-ND": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC": "noncommercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_ELEMENT_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}

# Other licenses identifiable from a one-sentence notice: category and name pattern.
_OTHER_LICENSES = {
    "Apache-2.0": (
        "permissive",
        r"apache (?:software )?(?:license )?(?:version |v ?)?2(?:\.0)?",
    ),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "CC0-1.0": ("public_domain", "(?:creative commons )?cc0|creative commons zero"),
    "EPL-2.0": (
        "weak_copyleft",
        r"(?:eclipse public license|epl) (?:version |v ?)?2\.0",
    ),
    "GFDL": ("copyleft", "gnu free documentation license|gfdl"),
    "ISC": ("permissive", "isc"),
    "MIT": ("permissive", "mit"),
    "MPL-2.0": (
        "weak_copyleft",
        r"(?:mozilla public license|mpl) (?:version |v ?)?2\.0",
    ),
    "Unlicense": ("public_domain", "unlicense"),
}

# Clauses of licenses that are usually quoted in full.
_CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "mit_disclaimer": "the software is provided as is without warranty of any kind",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_disclaimer": "this software is provided by .{1,120} as is and any express(?:ed)? or",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_disclaimer": "the software is provided as is and .{1,80} disclaims? all warranties",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_dedication": "free and unencumbered software released into the public domain",
    "other_notice": rf"{_NOTICE_PREFIX_PATTERN}(?:\S+ ){{1,6}}license",
    "rights_reserved": "all rights reserved",
}

_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
_LICENSE_TEXT_RULES = (
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_condition", "mit_disclaimer")),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_condition")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "mit_disclaimer")),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_CLAUSES, "bsd_disclaimer")),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_disclaimer")),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_dedication",)),
    LicenseRule("Other", "unknown", ("other_notice",)),
    LicenseRule("All-Rights-Reserved", "reserved", ("rights_reserved",)),
)


def _named_licenses() -> dict[str, tuple[str, str]]:
    """Map each license a notice can name to its category and pattern, most specific first."""
    licenses = {}
    for family, (category, aliases, versions) in _GNU_LICENSES.items():
        pattern = f"(?:gnu )?(?:{aliases})"
        for version in versions:
            version_pattern = version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
            full_pattern = f"{pattern}(?:.{{0,80}} version | ?v? ?){version_pattern}"
            licenses[f"{family}-{version}-or-later"] = (
                category,
                f"{full_pattern} .{{0,50}}later",
            )
            licenses[f"{family}-{version}-only"] = category, full_pattern
        licenses[family] = category, pattern
    for elements, category in _CREATIVE_COMMONS.items():
        pattern = " ".join(
            [
                "(?:cc|creative commons)",
                *map(_CC_ELEMENT_PATTERNS.get, elements.split("-")),
            ]
        )
        for major in (2, 3, 4):
            licenses[f"CC-{elements}-{major}.0"] = (
                category,
                rf"{pattern} (?:license )?{major}\.0",
            )
        licenses[f"CC-{elements}"] = category, pattern
    return licenses | _OTHER_LICENSES


def _build_common_catalog() -> LicenseCatalog:
    licenses = _named_licenses()
    notices = {
        f"{name}_notice": f"{_NOTICE_PREFIX_PATTERN}(?:{pattern})"
        for name, (_, pattern) in licenses.items()
    }
    rules = [
        LicenseRule(name, category, (f"{name}_notice",))
        for name, (category, _) in licenses.items()
    ]
    denial = {"denial": f"(?:not|never|no longer) (?:be |been )?{_LICENSED_PATTERN}"}
    return LicenseCatalog(denial | notices | _CLAUSES, (*_LICENSE_TEXT_RULES, *rules))


COMMON_LICENSES = _build_common_catalog()
