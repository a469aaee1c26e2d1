"""License notice templates and their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. A license may have several templates."""

    license: str
    wording: str


# The six Creative Commons licenses, and each version's edition name and spelling of "no derivatives".
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-{no_derivatives}",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-{no_derivatives}",
}
_CREATIVE_COMMONS_VERSIONS = (
    ("3.0", "Unported", "NoDerivs"),
    ("4.0", "International", "NoDerivatives"),
)

# License names as they appear in notices. Every name is combined with every grant phrase.
_GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {terms.format(no_derivatives=no_derivatives)} {version} {edition} License",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version, edition, no_derivatives in _CREATIVE_COMMONS_VERSIONS
    },
}

# Grant paragraphs from the official license texts and headers.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later"
    " version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the"
    " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
_LICENSE_PARAGRAPHS = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General Public", 2),
    "GPL-3.0": _GNU_HEADER.format("General Public", 3),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public", 3),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used"
        " to endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:"
    ),
}

TEMPLATES = (
    *(
        Template(spdx, f"{grant} {name}.")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for grant in _GRANT_PHRASES
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}.") for spdx in _LICENSE_NAMES),
    *(Template(spdx, wording) for spdx, wording in _LICENSE_PARAGRAPHS.items()),
)

# Text is scanned around these keyword stems. Every template contains at least one.
CUES = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc-by",
    "cc0",
)

# Adding, removing or changing one of these words, or a number, indicates a different license.
DECISIVE_WORDS = frozenset(
    "no not never except only unless non commercial noncommercial sharealike noderivatives noderivs nc nd sa cc"
    " mit isc bsd apache mozilla gnu lesser library affero".split()
)
