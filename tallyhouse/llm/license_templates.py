"""The wordings that `tallyhouse.llm.licenses` looks for unless it is given others."""

from __future__ import annotations

import re
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license, named by its SPDX identifier where it has one.

    Square brackets mark key phrases, which distinguish the template from similar ones and must
    match exactly. Matching always ignores case, punctuation and line breaks.
    """

    license: str
    form: str
    text: str


# Opening phrases and license names that are combined into one-line notices.
_NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
)
_NOTICE_NAMES = (
    ("MIT", "the [MIT License]"),
    ("ISC", "the [ISC License]"),
    ("Apache-2.0", "the [Apache] License, Version [2.0]"),
    ("Apache-2.0", "the [Apache 2.0] License"),
    ("BSD-2-Clause", "the [BSD 2-Clause] License"),
    ("BSD-3-Clause", "the [BSD 3-Clause] License"),
    ("MPL-2.0", "the [Mozilla Public] License, Version [2.0]"),
    ("CC0-1.0", "[CC0] 1.0"),
)

# GNU licenses as (identifier, title, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public", "2"),
    ("GPL-3.0", "GNU General Public", "3"),
    ("LGPL-2.1", "GNU Lesser General Public", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public", "3"),
    ("AGPL-3.0", "GNU Affero General Public", "3"),
)

# Creative Commons licenses as (short name, long name), and their versions.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Licenses stored in ``license_texts``, with the titles that distinguish them from similar ones.
_LONG_LICENSES = (
    ("Apache-2.0", "Apache License Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)

# The published texts and file headers of common licenses.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote] products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_UNLICENSE_OPENING = """
This is free and unencumbered software released into the [public domain]. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_UNLICENSE_TERMS = """
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
For more information, please refer to https://unlicense.org/
"""
_APACHE_HEADER = """
Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the [Mozilla Public] License, v. [2.0]. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
[{title}] License as published by the Free Software Foundation, either [version {version}] of the
License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the {title} License for more details.
"""


def load_common_templates() -> list[LicenseTemplate]:
    """Return the texts, headers and one-line notices of common software and content licenses."""
    templates = [
        LicenseTemplate("MIT", "text", _MIT),
        LicenseTemplate("ISC", "text", _ISC),
        LicenseTemplate("BSD-2-Clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
        LicenseTemplate(
            "BSD-3-Clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
        ),
        LicenseTemplate("Unlicense", "text", _UNLICENSE_OPENING + _UNLICENSE_TERMS),
        LicenseTemplate("Unlicense", "header", _UNLICENSE_OPENING),
        LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER),
        LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER),
        LicenseTemplate("All-Rights-Reserved", "notice", "[All rights reserved]"),
    ]
    notice_names = list(_NOTICE_NAMES)
    for identifier, title, version in _GNU_LICENSES:
        header = _GNU_HEADER.format(title=title, version=version)
        templates.append(LicenseTemplate(identifier, "header", header))
        notice_names.append((identifier, f"the [{title}] License, [version {version}]"))
    for short_name, long_name in _CREATIVE_COMMONS_LICENSES:
        for version in _CREATIVE_COMMONS_VERSIONS:
            identifier = f"CC-{short_name}-{version}"
            notice_names.append((identifier, f"[CC {short_name} {version}]"))
            notice_names.append(
                (identifier, f"a [Creative Commons {long_name} {version}] License")
            )
    for identifier, name in notice_names:
        for opening in _NOTICE_OPENINGS:
            templates.append(LicenseTemplate(identifier, "notice", f"{opening} {name}"))
    return templates + [_load_long_template(*entry) for entry in _LONG_LICENSES]


def _load_long_template(identifier: str, title: str) -> LicenseTemplate:
    raw_text = (files(__package__) / "license_texts" / f"{identifier}.txt").read_text(
        "utf-8"
    )
    # Square brackets in the published text mark placeholders, not key phrases, so strip them.
    text = " ".join(re.sub(r"[][]", " ", raw_text).split()).rstrip(".!>")
    return LicenseTemplate(identifier, "text", text.replace(title, f"[{title}]", 1))
