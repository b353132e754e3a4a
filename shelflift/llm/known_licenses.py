"""Reference texts and notices for common licenses, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Published texts of short licenses and standard file headers, without copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

# Long licenses are matched by the canonical digest of their full published text.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "CC0-1.0": "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    "GFDL-1.2": "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    "GFDL-1.3": "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    "GPL-1.0": "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    "GPL-2.0": "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    "GPL-3.0": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.0": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "c202efd34f0ebad544d7f6488dd4d2419fb80f218fc3004e2f80f2976442138c",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}

# License families as (SPDX identifier prefix, full name, versions).
_FAMILIES = (
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
)
_UNVERSIONED = ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Unlicense")

# One-line notices. Other common prefixes are normalized to "Licensed under" before matching.
_NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licensed under {} License",
    "License: {}",
    "SPDX-License-Identifier: {}",
)


def known_licenses() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for each known variant of a license text or notice."""
    full_texts = {
        "MIT": _MIT,
        "ISC": _ISC,
        "BSD-2-Clause": _BSD.format(""),
        "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    }
    for name, text in full_texts.items():
        titles = (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        )
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield name, f"{title}\n\n{rights_notice}\n{text}"
    yield from [("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MPL_HEADER)]
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for prefix, name, versions in _FAMILIES:
        for version, work in product(
            versions, ("program", "library") if "GPL" in prefix else ()
        ):
            header = _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{prefix}-{version}-or-later", header
    for (spdx_id, name), template in product(_license_aliases(), _NOTICE_TEMPLATES):
        yield spdx_id, template.format(name)


def _license_aliases() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, alias)`` for each recognized name of a license."""
    yield from zip(_UNVERSIONED, _UNVERSIONED, strict=True)
    for prefix, full_name, versions in _FAMILIES:
        for version in versions:
            spdx_id = f"{prefix}-{version}"
            version_forms = (version, version.removesuffix(".0"))
            suffixes = (
                ("", "International", "Unported") if prefix.startswith("CC-") else ("",)
            )
            for parts in product(
                (prefix, full_name), ("", "v", "version"), version_forms, suffixes
            ):
                yield spdx_id, " ".join(parts)
            for scope in ("-only", "-or-later") if "GPL" in prefix else ():
                yield spdx_id + scope, spdx_id + scope
