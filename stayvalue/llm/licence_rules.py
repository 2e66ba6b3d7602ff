"""Sentence patterns for the licence scanner, and rules that map sequences of sentences to licences.

Patterns are regular expressions over normalised text: lower-case words and version numbers separated by single
spaces, using the spelling "license". Licences are named by their SPDX identifiers where available.
"""

# Matches the start of a licence grant, such as "licensed under the".
_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!not be )(?<!never )(?<!n t )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under|(?:covered|governed) by)"
    r"|subject to the terms|spdx license identifier|^license)"
    r"(?: (?:the|a|an|terms|and|conditions|of|either|both)){0,6}"
)
_OR_LATER_PATTERN = r"(?: of the license)? or(?: at your option)?(?: any)? later"


def _version_pattern(version: str) -> str:
    """Build a regex for common ways of writing ``version``, with or without a trailing ``.0``."""
    number_pattern = version.removesuffix(".0").replace(".", r"\.") + (
        r"(?:\.0)?" if version.endswith(".0") else ""
    )
    return rf"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version| ?v)? ?{number_pattern}"


def _gnu_patterns(
    abbreviation: str, name_prefix: str, versions: tuple[str, ...]
) -> list[tuple[str, str]]:
    name_pattern = f"(?:gnu )?(?:{name_prefix}general public license(?: {abbreviation.lower()})?|{abbreviation.lower()})"
    versioned_patterns = [
        (
            f"{abbreviation}-{version}-{suffix}",
            name_pattern + _version_pattern(version) + suffix_pattern,
        )
        for version in versions
        for suffix, suffix_pattern in (("or-later", _OR_LATER_PATTERN), ("only", ""))
    ]
    return [*versioned_patterns, (abbreviation, name_pattern)]


# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_COMBINATIONS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")


def _creative_commons_patterns(combination: str) -> list[tuple[str, str]]:
    name_pattern = " ".join(
        [
            "(?:cc|creative commons)",
            *(_CC_CONDITIONS[condition] for condition in combination.split("-")),
        ]
    )
    return [
        (f"CC-{combination}-$1", name_pattern + r"(?: license)?(?: version)? (\d\.\d)"),
        (f"CC-{combination}", name_pattern),
    ]


# (licence, pattern) pairs for licence names as they appear in a grant, longer names first.
LICENCE_NAME_PATTERNS = [
    *_gnu_patterns("AGPL", "affero ", ("3.0",)),
    *_gnu_patterns("LGPL", "(?:lesser|library) ", ("3.0", "2.1", "2.0")),
    *_gnu_patterns("GPL", "", ("3.0", "2.0")),
    *(
        entry
        for combination in _CC_COMBINATIONS
        for entry in _creative_commons_patterns(combination)
    ),
    ("CC0-1.0", "(?:cc0|cc zero|creative commons zero)"),
    ("Apache-2.0", "apache(?: software)?" + _version_pattern("2.0")),
    ("BSD-3-Clause", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSD", "bsd"),
    ("BSL-1.0", r"(?:boost software license|bsl 1\.0)"),
    ("EPL-2.0", "(?:eclipse public|epl)" + _version_pattern("2.0")),
    ("EPL-1.0", "(?:eclipse public|epl)" + _version_pattern("1.0")),
    ("GFDL", "(?:gnu free documentation license|gfdl)"),
    ("ISC", "isc"),
    ("MIT", "(?:mit|expat)"),
    ("MPL-2.0", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
    ("Unlicense", "unlicense"),
    ("Zlib", "zlib"),
]

# (identifier, pattern) pairs for known sentences. Earlier entries take precedence and consume the text they match.
SENTENCE_PATTERNS = [
    ("grant", _GRANT_PATTERN),
    *(
        (f"name:{name}", rf"(?<=<grant> |\bor |\bor the ){pattern}")
        for name, pattern in LICENCE_NAME_PATTERNS
    ),
    (
        "mit-permission",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-notice",
        "copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "isc-permission",
        "permission to use copy modify and(?: or)? distribute this software for any purpose",
    ),
    (
        "bsd-permission",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-source",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-binary",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-advertising",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-endorsement",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "zlib-permission",
        "permission is granted to anyone to use this software for any purpose",
    ),
    ("zlib-origin", "the origin of this software must not be misrepresented"),
    ("unencumbered", "free and unencumbered software released into the public domain"),
    (
        "dedication",
        "(?<!not )(?:is in|released into|placed in(?:to)?|dedicated to) the public domain",
    ),
    ("compliance", "you may not use this file except in compliance with the license"),
    (
        "copy",
        "(?:you may obtain|you should have received) a copy of the(?: [a-z]+){0,4} license",
    ),
    (
        "see-licence",
        "see the(?: [a-z]+){0,4} license for (?:more details|the specific language)",
    ),
    (
        "as-is",
        "(?:is provided(?: [a-z]+){0,8} as is|on an as is basis|without any warranty)",
    ),
    (
        "no-copying",
        "unauthori[sz]ed (?:copying|reproduction|use)(?: [a-z]+){0,10} prohibited",
    ),
    ("reserved", "all rights reserved"),
    ("copyright", r"copyright(?: c)? \d{4}"),
]

# Prefilter: only sentences containing one of these substrings are scanned. Every known sentence contains one.
KEYWORDS = (
    "licen copyright permission redistribut warrant rights domain commons unauthori advertising endorse "
    "misrepresent under covered governed subject provided basis"
).split()
# Unrecognised sentences that match this pattern are flagged for manual review.
UNKNOWN_LICENCE_PATTERN = r"(?:licensed (?:under|to)|license agreement|under(?: [a-z0-9.]+){1,8} license|permission is hereby)"

# (licence, sentence identifier sequence) pairs in order of precedence. A rule consumes the sentences it matches.
RULES = [
    # A grant followed by several consecutive licence names yields all of them.
    ("$1", r"(?:<grant>|(?!^)\G) <name:([^>]+)>"),
    (
        "BSD-4-Clause",
        "<bsd-permission> <bsd-source> <bsd-binary> <bsd-advertising> <bsd-endorsement>",
    ),
    ("BSD-3-Clause", "<bsd-permission> <bsd-source> <bsd-binary> <bsd-endorsement>"),
    ("BSD-2-Clause", "<bsd-permission> <bsd-source> <bsd-binary>"),
    ("MIT", "<mit-permission> <mit-notice>"),
    ("MIT-0", "<mit-permission> <as-is>"),
    ("ISC", "<isc-permission> <as-is>"),
    ("Zlib", "<zlib-permission> <zlib-origin>"),
    ("Unlicense", "<unencumbered>"),
    ("Public-Domain", "<dedication>"),
    ("Proprietary", "<no-copying>"),
    # Directly before an open licence, "all rights reserved" is part of the copyright line and is not a restriction.
    ("All-Rights-Reserved", r"(?<!<copyright> )<reserved>|<reserved>(?! \[)"),
    ("Unknown", "<unknown>|<[a-z]+-permission>"),
]

# Licence categories from most to least restrictive, matched by licence name prefix.
CATEGORIES = [
    ("proprietary", "Proprietary|All-Rights-Reserved"),
    ("restricted", "CC-BY-N[CD]"),
    ("unknown", "Unknown"),
    ("copyleft", "A?GPL|LGPL|GFDL|MPL|EPL|CC-BY-SA"),
    ("permissive", "MIT|BSD|BSL|ISC|Apache|Zlib|CC-BY"),
    ("public-domain", "Public-Domain|Unlicense|CC0"),
]
