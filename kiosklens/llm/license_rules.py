"""Sentence patterns and matching rules for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license and the sequence of sentence IDs that identifies it; ``?`` marks an optional ID."""

    license: str
    family: str
    sentences: str


# License families, from most to least restrictive.
FAMILIES = (
    "restricted",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
    "reserved",
)

# A sentence containing one of these stems counts as legal text, even if no known pattern matches.
LEGAL_STEMS = (
    "licen[cs]|copyright|rights|permission|redistribut|warrant|software|endorse|domain|commons"
    r"|gpl|\bcc[-\s0]"
)

# Prefilter keywords for known sentences that may lack a legal stem: grants of any license and the
# "any later version" clause. Sentences with neither kind of stem are not normalised.
PLAIN_STEMS = "under|subject|governed|later"

# Spelling normalisations, applied in order to lowercase, single-spaced text.
SPELLING_REPLACEMENTS = (
    ("licenc", "licens"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b|\bgnu lgpl", "lgpl"),
    (r"\b(?:gnu )?affero general public license\b|\bgnu agpl", "agpl"),
    (r"\b(?:gnu )?general public license\b|\bgnu gpl", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\b(?:creative commons|cc) (?:zero|0)\b", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (" as published by the free software foundation(?: either)?", ""),
    (r"(?<=gpl)v?(?=\d)| (?:version |v ?)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
)

# Licenses granted by name in a single sentence: (identifier, family, normalised name pattern).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", "agpl 3"),
    ("AGPL", "copyleft", "agpl(?! 3)"),
    ("GPL-3.0", "copyleft", "gpl 3"),
    ("GPL-2.0", "copyleft", "gpl 2"),
    ("GPL", "copyleft", "gpl(?! [23])"),
    ("LGPL-3.0", "weak_copyleft", "lgpl 3"),
    ("LGPL-2.1", "weak_copyleft", r"lgpl 2\.1"),
    ("LGPL", "weak_copyleft", r"lgpl(?! 3| 2\.1)"),
    ("MPL-2.0", "weak_copyleft", "mpl 2"),
    ("MPL", "weak_copyleft", "mpl(?! 2)"),
    ("EPL-2.0", "weak_copyleft", "epl 2"),
    ("EPL", "weak_copyleft", "epl(?! 2)"),
    ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?2"),
    ("Apache", "permissive", "apache (?:software )?license(?! 2)"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSD", "permissive", "bsd(?! [23] clause)"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl) 1"),
    ("CC0-1.0", "public_domain", "cc0"),
    ("Unlicense", "public_domain", "unlicense"),
    *(
        (
            f"CC-{terms}{version}",
            family,
            f"cc {terms.lower().replace('-', ' ')}{version_pattern}",
        )
        for terms, family in (
            ("BY", "permissive"),
            ("BY-SA", "copyleft"),
            ("BY-ND", "restricted"),
            ("BY-NC", "restricted"),
            ("BY-NC-SA", "restricted"),
            ("BY-NC-ND", "restricted"),
        )
        for version, version_pattern in (
            ("-3.0", " 3"),
            ("-4.0", " 4"),
            ("", r"(?! (?:3|4|sa|nd|nc)\b)"),
        )
    ),
)

# Match the text preceding a license name in a grant, including any other licenses listed first.
_LICENSE_NAME_PATTERN = "|".join(pattern for _, _, pattern in _NAMED_LICENSES)
_GRANT_PATTERN = (
    "(?:(?<!not )(?:licensed|released|distributed|available|published|provided|modify it) under"
    "|subject to|governed by|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)? "
    f"(?:(?:{_LICENSE_NAME_PATTERN})(?: license| only| or later)? (?:and|or)(?: the| an?)? ){{0,4}}"
)

# Maps each sentence ID to a regex over normalised text, based on the published license texts.
SENTENCES = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice .*shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted",
    "bsd-permission": "redistribution and use in source and binary forms with or without"
    " modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unencumbered": "this is free and unencumbered software",
    "public-domain": "(?<!not )(?:released|dedicated|placed) (?:into|to|in) the public domain",
    "later-version": "or at your option any later version",
    "as-is": "software is provided (?:by .{1,80} )?as is",
    **{
        f"grant-{license_id}": _GRANT_PATTERN + pattern
        for license_id, _, pattern in _NAMED_LICENSES
    },
}

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "all-rights-reserved? bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "all-rights-reserved? bsd-permission bsd-source bsd-binary bsd-endorsement",
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        "all-rights-reserved? bsd-permission bsd-source bsd-binary",
    ),
    Rule("MIT", "permissive", "all-rights-reserved? mit-permission mit-notice"),
    Rule("MIT-0", "permissive", "mit-permission as-is"),
    Rule("ISC", "permissive", "isc-permission as-is"),
    Rule("Unlicense", "public_domain", "unencumbered public-domain"),
    *(
        Rule(
            f"{license_id}-or-later",
            family,
            f"all-rights-reserved? grant-{license_id} later-version",
        )
        for license_id, family, _ in _NAMED_LICENSES
        if "GPL-" in license_id
    ),
    *(
        Rule(license_id, family, f"all-rights-reserved? grant-{license_id}")
        for license_id, family, _ in _NAMED_LICENSES
    ),
    Rule("Public-Domain", "public_domain", "public-domain"),
    Rule("All-Rights-Reserved", "reserved", "all-rights-reserved"),
)
