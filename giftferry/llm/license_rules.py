"""Licence detection rules: sentence patterns for common licences and notices, and the sequences that identify them.

Patterns are matched against normalised sentences: lower-cased, with each run of non-alphanumeric characters replaced
by one space, and padded with a space at both ends. For example, "Version 2.0" becomes " version 2 0 ".
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

# Licence categories, from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Rule(NamedTuple):
    """Maps consecutive ``sentences`` to a ``license``. A ``fallback`` rule applies only if no earlier rule matched."""

    license: str
    terms: str
    sentences: tuple[str, ...]
    fallback: bool = False


def any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


# Identifier -> variants of a phrase whose meaning does not depend on context.
_FIXED_PHRASES = {
    "COPYRIGHT": [r"copyright (?:c |copyright )?(?:19|20)\d\d"],
    "RIGHTS_RESERVED": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "derechos reservados",
        "tous droits réservés",
    ],
    "PUBLIC_DOMAIN": [
        "(?:released into|dedicated to|placed in|placed into|work is in) the public domain"
    ],
    "UNENCUMBERED": ["this is free and unencumbered software"],
    "MIT_PERMISSION": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
    ],
    "MIT_NOTICE": [
        "the above copyright notice and this permission notice shall be included in all copies"
    ],
    "ISC_PERMISSION": [
        "use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    ],
    "ISC_NOTICE": [
        "the above copyright notice and this permission notice appear in all copies"
    ],
    "BSD_PERMISSION": [
        "redistribution and use in source and binary forms with or without modification are permitted"
    ],
    "BSD_SOURCE": [
        "redistributions of source code must retain the above copyright notice"
    ],
    "BSD_BINARY": [
        "redistributions in binary form must reproduce the above copyright notice"
    ],
    "BSD_ADVERTISING": [
        "all advertising materials mentioning features or use of this software must display"
    ],
    "BSD_ENDORSEMENT": [
        "be used to endorse or promote products derived from this software"
    ],
    "PSF_AGREEMENT": [
        "this license agreement is between the python software foundation"
    ],
    # Some full licence texts refer to works under other licences. Consume those grant phrases to avoid false positives.
    "OTHER_WORKS": [
        "link or combine any covered work with a work licensed under",
        "some other free software foundation software is covered by",
        "with other software that is released under",
    ],
    "NO_WARRANTY": [
        "without (?:any )?warrant(?:y|ies)",
        "warranties (?:.{0,200})are disclaimed",
    ],
}

# Phrases that introduce a licence grant, and the prefixes that negate them.
_GRANTS = [
    "(?:licensed|relicensed|released|distributed|published|available|provided|offered|shared) under",
    "(?:modify it|redistribute it|modify this document|licenses this file to you) under",
    "subject to",
    "governed by",
    "covered by",
]
_NEGATION = r"(?:not|never|neither|nor|cannot|\w+n t|no longer|previously|formerly) (?:(?:be|been|being|yet|\w+ly) )*+"
# Field labels whose value is always a licence.
_LABELS = ["spdx license identifier", "(?<=^ )license"]
# Words allowed between a grant and the first licence name, and additional words allowed between names and versions.
_LEAD_IN = "the|a|an|both|either|of|terms|and|conditions|provisions|gnu|sil"
_FILLERS = (
    r"or|under|licenses?|software|style|only|version|one|at your option|international|unported|generic|universal"
    r"|as published by the free software foundation(?: inc)?|with(?: \w+){1,2} (?:exception|note)(?: \d \d)?"
)

_CC_ELEMENTS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_TERMS = {
    "": "permissive",
    "SA": "copyleft",
    "ND": "no_derivatives",
    "NC": "non_commercial",
    "NC SA": "non_commercial",
    "NC ND": "non_commercial",
}
_GNU = {
    "AGPL": ("affero general public license|affero gpl|agpl", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "GPL": ("general public license|gpl", ("1.0", "2.0", "3.0")),
}
# Licences detected from a grant alone: identifier -> (name pattern, terms, versions).
_NAMED = {
    "Artistic": ("artistic", "permissive", ("1.0", "2.0")),
    "0BSD": ("0bsd|zero clause bsd", "permissive", ()),
    "BSD": ("bsd", "permissive", ()),
    "CDDL": (
        "common development and distribution license|cddl",
        "copyleft",
        ("1.0", "1.1"),
    ),
    "EUPL": ("european union public license|eupl", "copyleft", ("1.1", "1.2")),
    "GFDL": ("free documentation license|gfdl", "copyleft", ("1.1", "1.2", "1.3")),
    "ODbL": ("open database license|odbl", "copyleft", ("1.0",)),
    "OFL": ("open font license|ofl", "copyleft", ("1.0", "1.1")),
    "PSF": ("python software foundation license|psf", "permissive", ("2.0",)),
    "Zlib": ("zlib", "permissive", ()),
}
# Names that can also refer to institutions or other things, so the text after them must indicate a licence.
_AMBIGUOUS = "mit|isc|apache|artistic|epl|mpl|psf|zlib"


def _cc_name(elements: str) -> str:
    return "-".join(["CC-BY", *elements.split()])


def _cc_pattern(elements: str) -> str:
    attribution = (
        "(?:cc by|creative commons attribution|creativecommons org licenses by)"
    )
    return " ".join([attribution, *map(_CC_ELEMENTS.get, elements.split())])


# Identifier -> licence name pattern. Longer names must come before their prefixes.
_NAMES = {
    "APACHE": "apache",
    "MIT": "mit",
    "ISC": "isc",
    "BSD-2": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl",
    "BOOST": "boost software license|bsl 1 0",
    "CC0": "cc0|creative commons zero|creativecommons org publicdomain zero",
    "UNLICENSE": "unlicense",
    **{family: pattern for family, (pattern, _) in _GNU.items()},
    **{identifier: pattern for identifier, (pattern, _, _) in _NAMED.items()},
    **{_cc_name(elements): _cc_pattern(elements) for elements in reversed(_CC_TERMS)},
}


def _version_pattern(version: str) -> str:
    """Build a regex for a version number, treating a trailing ".0" as optional."""
    major, minor = version.split(".")
    return f"(?:version |v ?)?{major}" + (
        "(?: 0|(?! [1-9] ))" if minor == "0" else f" {minor}"
    )


_QUALIFIERS = {
    **{
        f"V{version}": _version_pattern(version)
        for version in ("1.0", "1.1", "1.2", "1.3", "2.0", "2.1", "2.5", "3.0", "4.0")
    },
    "OR_LATER": "(?:any|or) later",
}

# Identifier -> pattern for each part of a statement, such as a licence name, its version or "or any later version".
SENTENCES = {
    **{identifier: any_of(variants) for identifier, variants in _FIXED_PHRASES.items()},
    **_NAMES,
    **_QUALIFIERS,
}

_PHRASE_PATTERNS = [
    pattern for variants in _FIXED_PHRASES.values() for pattern in variants
]
_NAME = any_of(_NAMES.values())
_LEAD = f"(?:(?:{_LEAD_IN}) )*+"
_LICENSE_CONTEXT = rf"$|(?:(?:software )?licenses?|style|terms|version|v|v?\d|(?:or |and )?{_LEAD}{_NAME}) "
_UNAMBIGUOUS_NAME = f"(?!(?:{_AMBIGUOUS}) (?!{_LICENSE_CONTEXT})){_NAME}"


def _license_list_pattern(name_pattern: str) -> str:
    return f"{_LEAD}{name_pattern} (?:{any_of([name_pattern, *_QUALIFIERS.values(), _FILLERS, _LEAD_IN])} )*+"


# Patterns for a text declaring its own licence. Names anywhere else are treated as mentions. The leftmost match wins,
# so a negation consumes its grant phrase and the licence names after it are not matched.
STATEMENTS = (
    rf"{_NEGATION}(?:{any_of(_GRANTS)}|released|dedicated|placed) ",
    f"{any_of(_PHRASE_PATTERNS)} ",
    f"{any_of(_GRANTS)} {_license_list_pattern(_UNAMBIGUOUS_NAME)}",
    f"(?:{any_of(_LABELS)} |(?=creativecommons org )){_license_list_pattern(_NAME)}",
    # The title of a full licence text, with its version and date.
    rf"{_NAME}(?: license)?(?<=license) version \d (?:\d )?(?=(?:\d+ )?(?:january|february|june|november) \d{{4}} )",
)

# Rewrites for normalised sentences: "gplv3" becomes "gpl 3", and "version 2 of the gpl" becomes "gpl version 2".
NORMALISATION_RULES = {
    r"(gpl|apache|mpl|epl)v?(\d) ": "$1 $2 ",
    rf" (version \d(?: \d)?(?: or later)?) of {_LEAD}({_NAME}) ": " $2 $1 ",
}


def _extract_keywords(patterns: Iterable[str]) -> tuple[str, ...]:
    """Return prefilter keywords covering every pattern (outside its groups), plus those that normalisation rewrites."""
    keywords = ["licen", "©"]
    for pattern in patterns:
        required_text = re.sub(r"\([^()]*\)\??|\\\w", " ", pattern)
        if not any(keyword in required_text for keyword in keywords):
            keywords.append(max(required_text.split(), key=len))
    return tuple(keywords)


# Prefilter: a sentence with none of these keywords cannot contain a licence statement and is skipped.
KEYWORDS = _extract_keywords(
    [*_PHRASE_PATTERNS, *_GRANTS, *_LABELS, "creativecommons org"]
)


def _version_rules(
    sentence_id: str, name: str, terms: str, *versions: str
) -> list[Rule]:
    """Build one rule per licence version, followed by a rule for unversioned grants."""
    return [
        *(Rule(f"{name}-{v}", terms, (sentence_id, f"V{v}")) for v in versions),
        Rule(name, terms, (sentence_id,)),
    ]


def _gnu_version_rules() -> list[Rule]:
    """Build an "-or-later" rule followed by an "-only" rule for each version of each GNU licence."""
    rules = []
    for family, (_, versions) in _GNU.items():
        for version in versions:
            rules.append(
                Rule(
                    f"{family}-{version}-or-later",
                    "copyleft",
                    (family, f"V{version}", "OR_LATER"),
                )
            )
            rules.append(
                Rule(f"{family}-{version}-only", "copyleft", (family, f"V{version}"))
            )
    return rules


_BSD = ("BSD_PERMISSION", "BSD_SOURCE", "BSD_BINARY")

# Rules are applied in order and consume the sentences they match, so longer sequences must come before their prefixes.
RULES = (
    *_gnu_version_rules(),
    *_version_rules("MPL", "MPL", "copyleft", "1.1", "2.0"),
    *_version_rules("EPL", "EPL", "copyleft", "1.0", "2.0"),
    *(
        rule
        for elements, terms in _CC_TERMS.items()
        for rule in _version_rules(
            _cc_name(elements), _cc_name(elements), terms, "2.0", "2.5", "3.0", "4.0"
        )
    ),
    *_version_rules("APACHE", "Apache", "permissive", "1.1", "2.0"),
    Rule("MIT", "permissive", ("MIT_PERMISSION", "MIT_NOTICE")),
    Rule("MIT", "permissive", ("MIT",)),
    Rule("MIT-0", "permissive", ("MIT_PERMISSION", "NO_WARRANTY")),
    Rule("BSD-4-Clause", "permissive", (*_BSD, "BSD_ADVERTISING")),
    Rule("BSD-3-Clause", "permissive", (*_BSD, "BSD_ENDORSEMENT")),
    Rule("BSD-3-Clause", "permissive", ("BSD-3",)),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("BSD-2-Clause", "permissive", ("BSD-2",)),
    Rule("ISC", "permissive", ("ISC_PERMISSION", "ISC_NOTICE")),
    Rule("0BSD", "permissive", ("ISC_PERMISSION",)),
    Rule("PSF-2.0", "permissive", ("PSF_AGREEMENT",)),
    Rule("ISC", "permissive", ("ISC",)),
    *(
        rule
        for name, (_, terms, versions) in _NAMED.items()
        for rule in _version_rules(name, name, terms, *versions)
    ),
    *(Rule(family, "copyleft", (family,)) for family in _GNU),
    Rule("BSL-1.0", "permissive", ("BOOST",)),
    Rule("CC0-1.0", "public_domain", ("CC0",)),
    Rule("Unlicense", "public_domain", ("UNLICENSE",)),
    Rule("Unlicense", "public_domain", ("UNENCUMBERED",)),
    Rule("Public-Domain", "public_domain", ("PUBLIC_DOMAIN",), fallback=True),
    Rule("All-Rights-Reserved", "proprietary", ("RIGHTS_RESERVED",), fallback=True),
)
