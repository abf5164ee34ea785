"""Sentence patterns for license detection, and the rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercase words and numbers separated by single spaces, with "licence"
spelled "license". Each sentence gets the ID of the first pattern that matches it.
"""

_LICENSED_UNDER_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|offered|shared|modify it) under"
    "|(?:governed|covered) by|subject to)"
)
_GRANT_PATTERN = f"(?:{_LICENSED_UNDER_PATTERN}|spdx license identifier|^license)(?: the terms(?: and conditions)? of)?(?: the| an?)? "
_OR_LATER_PATTERN = r"(?: \S+){0,12} (?:or|any) later"
_GNU_FAMILIES = {
    "AGPL": ("(?:affero general public license|affero gpl|agpl)", ["3.0"]),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ["3.0", "2.1", "2.0"],
    ),
    "GPL": ("(?:general public license|gpl)", ["3.0", "2.0"]),
}
_CREATIVE_COMMONS_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CREATIVE_COMMONS_VARIANTS = [("NC", "SA"), ("NC", "ND"), ("NC",), ("SA",), ("ND",), ()]


def _version(version: str) -> str:
    return " ?(?:version |v ?)?" + version.replace(".0", "(?:[.]0)?").replace(
        ".1", "[.]1"
    )


def _build_gnu_patterns() -> dict[str, str]:
    patterns = {}
    for family, (name_pattern, versions) in _GNU_FAMILIES.items():
        base_pattern = f"(?:gnu )?{name_pattern}(?: as published by the free software foundation)?(?: either)?"
        for version in versions:
            patterns[f"{family}-{version}-or-later"] = (
                base_pattern + _version(version) + _OR_LATER_PATTERN
            )
            patterns[f"{family}-{version}"] = base_pattern + _version(version)
        patterns[family] = base_pattern
    return patterns


def _build_creative_commons_patterns() -> dict[str, str]:
    patterns = {}
    for terms in _CREATIVE_COMMONS_VARIANTS:
        variant = "-".join(["CC-BY", *terms])
        base_pattern = " ".join(
            [
                "(?:cc|creative commons) (?:by|attribution)",
                *(_CREATIVE_COMMONS_TERMS[term] for term in terms),
            ]
        )
        patterns |= {
            f"{variant}-{version}": base_pattern + _version(version)
            for version in ("4.0", "3.0", "2.0")
        }
        patterns[variant] = base_pattern
    return patterns


# Patterns for license names in grant sentences, keyed by SPDX identifier. Unversioned names get unversioned keys.
LICENSE_NAME_PATTERNS = {
    "MIT": "(?:(?<=identifier )mit|(?:mit|expat)(?: style)?(?: license|$))",
    "Apache-2.0": "apache(?: software)?(?: license)?" + _version("2.0"),
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD": "bsd(?: style)? license",
    "ISC": "isc",
    "MPL-2.0": "(?:mozilla public license|mpl)" + _version("2.0"),
    "EPL-2.0": "(?:eclipse public license|epl)" + _version("2.0"),
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons (?:zero|cc0))",
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
}

# Patterns for phrases from standard license texts and notices, keyed by sentence ID.
SENTENCE_PATTERNS = {
    "Denial": f"(?:not|never|no longer|isn t)(?: be| been)? {_LICENSED_UNDER_PATTERN}",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitCondition": "the above copyright notice and this permission notice shall be included in all copies",
    "IscPermission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "BsdPermission": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "AsIs": r"software is provided(?: \S+){0,12} as is",
    "Unencumbered": "this is free and unencumbered software released into the public domain",
    "ApacheTitle": r"^apache license version 2[.]0 january 2004",
    "Gpl3Title": "^gnu general public license version 3 29 june 2007",
    "Gpl2Title": "^gnu general public license version 2 june 1991",
    **{
        f"Under:{name}": _GRANT_PATTERN + pattern
        for name, pattern in LICENSE_NAME_PATTERNS.items()
    },
    "Dedication": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "AllRights": "all rights reserved$",
    "Copyright": r"^copyright (?:c )?\d{4}",
}

# Prefilter: lowercased text that contains none of these keywords cannot match any pattern above.
KEYWORDS = [
    "licen",
    "copyright",
    "permission",
    "redistribution",
    "advertising",
    "software",
    "reserved",
    "domain",
    "under",
    "governed",
    "covered",
    "subject",
]

_NOTICE_PATTERN = "(?:AllRights )?(?:Copyright )*"
_BSD_PREFIX_PATTERN = _NOTICE_PATTERN + "BsdPermission BsdSource BsdBinary "

# (license, pattern) pairs over consecutive sentence IDs, each followed by a space. Rules apply in order and consume
# the sentences they match, so "All rights reserved" directly before a grant counts as part of that notice.
RULES = [
    ("BSD-4-Clause", _BSD_PREFIX_PATTERN + "BsdAdvertising BsdEndorsement (?:AsIs )?"),
    ("BSD-3-Clause", _BSD_PREFIX_PATTERN + "BsdEndorsement (?:AsIs )?"),
    ("BSD-2-Clause", _BSD_PREFIX_PATTERN + "(?:AsIs )?"),
    ("MIT", _NOTICE_PATTERN + "MitPermission MitCondition (?:AsIs )?"),
    ("MIT-0", _NOTICE_PATTERN + "MitPermission AsIs "),
    ("ISC", _NOTICE_PATTERN + "IscPermission (?:AsIs )?"),
    ("Unlicense", "Unencumbered "),
    ("Apache-2.0", "ApacheTitle "),
    ("GPL-3.0", "Gpl3Title "),
    ("GPL-2.0", "Gpl2Title "),
    *[
        (name, f"{_NOTICE_PATTERN}Under:{name.replace('.', '[.]')} ")
        for name in LICENSE_NAME_PATTERNS
    ],
    ("Public-Domain", "Dedication "),
    ("All-Rights-Reserved", "AllRights "),
    (
        "Unknown",
        "(?:MitPermission|MitCondition|BsdPermission|BsdSource|BsdBinary|BsdAdvertising|BsdEndorsement) ",
    ),
]
