"""Text templates for license detection: standard notices, common names and SPDX tags."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """A text template for a ``license``, which is named by its SPDX identifier if it has one.

    For a full legal text, ``text`` holds the heading and ``closing`` holds the end marker.
    """

    license: str
    terms: str
    text: str
    closing: str = ""


# Standard notices, as published by the license stewards for inclusion in licensed works.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should
have received a copy of the {name} along with this program."""

MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the
{name}, Version {version} or any later version published by the Free Software Foundation"""

_LIBRARY_GPL = "GNU Library General Public License"

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Start and end markers of each full legal text.
_FULL_TEXT_MARKERS = {
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "permissions and limitations under the License",
    ),
    "Artistic-1.0-Perl": (
        'The "Artistic License" Preamble',
        "FOR A PARTICULAR PURPOSE. The End",
    ),
    "CC0-1.0": (
        "Creative Commons Legal Code CC0 1.0 Universal",
        "with respect to this CC0 or use of the Work",
    ),
    "GFDL-1.2": (
        "GNU Free Documentation License Version 1.2, November 2002",
        "permit their use in free software",
    ),
    "GFDL-1.3": (
        "GNU Free Documentation License Version 1.3, 3 November 2008",
        "permit their use in free software",
    ),
    "GPL-1.0": (
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
        "That's all there is to it",
    ),
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "Public License instead of this License",
    ),
    "GPL-3.0": (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "Public License instead of this License",
    ),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "That's all there is to it",
    ),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "That's all there is to it",
    ),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "choose that version for the Library",
    ),
    "MPL-1.1": (
        "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions",
        "Source Code for Your Modifications",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0 1. Definitions",
        "defined by the Mozilla Public License, v. 2.0",
    ),
}

# License identifier -> (category, *template texts).
_SINGLE_LICENSES = {
    "MIT": ("permissive", MIT, "MIT License"),
    "ISC": ("permissive", ISC, "ISC License"),
    "BSD-2-Clause": (
        "permissive",
        f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
        "BSD 2-Clause License",
        "2-Clause BSD License",
    ),
    "BSD-3-Clause": (
        "permissive",
        f"{BSD_CONDITIONS} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}",
        "BSD 3-Clause License",
        "3-Clause BSD License",
    ),
    "LicenseRef-BSD": ("permissive", "BSD License"),
    "Apache-2.0": (
        "permissive",
        APACHE,
        "Apache License, Version 2.0",
        "Apache 2.0 License",
    ),
    "LicenseRef-Apache": ("permissive", "Apache License"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "Artistic-1.0-Perl": ("copyleft", "Perl Artistic License"),
    "Artistic-2.0": ("copyleft", "Artistic License 2.0"),
    "MPL-1.1": ("copyleft", "Mozilla Public License, Version 1.1"),
    "MPL-2.0": ("copyleft", MOZILLA, "Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "Unlicense": ("public_domain", UNLICENSE, "under the Unlicense"),
    "CC0-1.0": ("public_domain", "CC0 1.0", "Creative Commons Zero"),
    "LGPL-2.0": (
        "copyleft",
        GNU.format(name=_LIBRARY_GPL, version=2),
        f"{_LIBRARY_GPL}, version 2",
        "LGPL 2.0",
    ),
    ALL_RIGHTS_RESERVED: ("proprietary", "All rights reserved"),
}

# GNU license abbreviation -> (full name, *versions).
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", "1.0", "2.0", "3.0"),
    "LGPL": ("GNU Lesser General Public License", "2.1", "3.0"),
    "AGPL": ("GNU Affero General Public License", "3.0"),
    "GFDL": ("GNU Free Documentation License", "1.2", "1.3"),
}

# Creative Commons license code -> (category, full name). Each is combined with every version in _CC_VERSIONS.
_CC_LICENSES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("noncommercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("noncommercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("noncommercial", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _iter_licenses() -> Iterator[tuple[str, ...]]:
    for identifier, details in _SINGLE_LICENSES.items():
        yield identifier, *details
    for abbrev, (name, *versions) in _GNU_LICENSES.items():
        yield f"LicenseRef-{abbrev}", "copyleft", name
        for version in versions:
            notice = (GFDL_NOTICE if abbrev == "GFDL" else GNU).format(
                name=name, version=version
            )
            yield f"{abbrev}-{version}", "copyleft", notice, f"{name}, version {version}", f"{abbrev} {version}"
    for (code, (category, name)), version in product(
        _CC_LICENSES.items(), _CC_VERSIONS
    ):
        yield f"CC-{code}-{version}", category, f"CC {code} {version}", f"Creative Commons {name} {version}"


def _iter_templates() -> Iterator[LicenseTemplate]:
    for identifier, category, *texts in _iter_licenses():
        if not identifier.startswith("LicenseRef-"):
            texts.append(f"SPDX-License-Identifier: {identifier}")
        yield from (LicenseTemplate(identifier, category, text) for text in texts)
        if identifier in _FULL_TEXT_MARKERS:
            yield LicenseTemplate(identifier, category, *_FULL_TEXT_MARKERS[identifier])


TEMPLATES = tuple(_iter_templates())
