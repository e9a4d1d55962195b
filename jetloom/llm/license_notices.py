"""Notice templates used by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice template and its label.

    Attributes:
        label: the licence label assigned to a match.
        wording: the template text. Phrases in braces are required, and there must be at least one.
        slack: the maximum distance, in words, between a word and its position in the template.
    """

    label: str
    wording: str
    slack: int = 3


# Phrases that must match exactly. Every occurrence is reported.
BASE_PHRASES = (
    Notice("cc-by", "{cc by}", slack=0),
    Notice("gpl", "{general public license}", slack=0),
    Notice("reserved", "{all rights reserved}", slack=0),
)

# Creative Commons conditions beyond attribution, mapped from code to name.
_CREATIVE_COMMONS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

# SPDX identifiers of common licences.
_SPDX_IDENTIFIERS = (
    "MIT Apache-2.0 GPL-2.0 GPL-3.0 LGPL AGPL MPL-2.0 BSD BSD-3-Clause ISC Zlib".split()
)

# Sentences from the published texts and recommended headers of common licences.
NOTICES = (
    *BASE_PHRASES,
    Notice("mit", "under the {MIT License}"),
    Notice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}",
    ),
    Notice("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    *(
        Notice(f"gpl-{n}.0", f"{{GNU General Public License}}, {{version {n}}}")
        for n in (2, 3)
    ),
    *(
        Notice(
            f"gpl-{n}.0",
            "under the terms of the {GNU General Public License} as published by the Free Software"
            f" Foundation, either {{version {n}}} of the License",
        )
        for n in (2, 3)
    ),
    Notice("lgpl", "GNU {Lesser General Public License}"),
    Notice("agpl", "GNU {Affero General Public License}"),
    Notice("gfdl", "GNU {Free Documentation License}"),
    Notice("mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    Notice("epl", "under the terms of the {Eclipse Public License}"),
    Notice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted} provided that the following conditions are met",
    ),
    Notice(
        "bsd-3-clause",
        "may be used to {endorse or promote products} derived from this software without specific"
        " {prior written permission}",
    ),
    Notice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee} is hereby granted",
    ),
    Notice("zlib", "The {origin of this software} must not be {misrepresented}"),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Notice("cc0", "{CC0} 1.0 Universal"),
    Notice("cc-by", "licensed under a {Creative Commons Attribution} License"),
    *(Notice(f"cc-by-{code}", f"{{CC BY-{code}}}") for code in _CREATIVE_COMMONS),
    *(
        Notice(f"cc-by-{code}", f"{{Creative Commons}} {{Attribution-{name}}}")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        Notice(name.lower(), f"{{SPDX-License-Identifier: {name}}}")
        for name in _SPDX_IDENTIFIERS
    ),
)
