"""Built-in licence texts, notices and digests, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Full texts of short public licences, and the standard headers of longer ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_APACHE_HEADER = """{grant} under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_FOUNDATION_GRANT = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements. See the NOTICE file distributed with this work for additional
information regarding copyright ownership. The ASF licenses this file to you"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER.format(grant="Licensed"),
    "GPL-3.0-or-later": _GNU_HEADER.format(name="GNU General Public License"),
    "AGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Affero General Public License"),
    "MPL-2.0": _MOZILLA_HEADER,
}

# Digests of long public licences, computed from their published texts by licenses.license_digest.
# Where a licence has two entries, the second excludes the appendix on how to apply the terms.
LICENSE_DIGESTS = (
    ("Apache-2.0", "df2346bd3735595183703f10976f82223e0a8e39a526c91bef3592d39457d498"),
    ("Apache-2.0", "24520c0adac3030c1508080f5d54aa4b950a5b86baa6e0b45e8ac588c9020a49"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    ("CC0-1.0", "32b126e0e1a904a5e9fa4183176ffb43ee3fb9bfbdf06a6a31e3d391c94e984f"),
    (
        "GFDL-1.2-only",
        "8093ea2b9a492aa52798995fc2f0ba715fded132bdb3189edf0a01004057ad71",
    ),
    (
        "GFDL-1.3-only",
        "71eb7cb3629c10e789e367bd870bd1f4b91692bec66c884c54e6f4917e871611",
    ),
    (
        "GPL-1.0-only",
        "850ba94def6aa23a7e4242441cdcf7175d31f3dfa3bd7b8017ec4583e8ad12f0",
    ),
    (
        "GPL-1.0-only",
        "b0670b7f6946c85b3b70dca1aa5584002e3940ff3df708f07152ee3c674efad2",
    ),
    (
        "GPL-2.0-only",
        "c33eeb2c68aac1028748346f3be43771d863edbf8f4305e8f8c7c76d7e4ad7d6",
    ),
    (
        "GPL-2.0-only",
        "bd6fe699aba54af00211328202a46bcd64d091de072919194ff7215db0e1935a",
    ),
    (
        "GPL-3.0-only",
        "1919d4849e6008bf389bdb55633737c05c2f3c68ed4b9d2f5a1b9b4745cdbd3f",
    ),
    (
        "GPL-3.0-only",
        "fe37a7ddff1e1b85ef10919a3a4bbaa88eb6f6b574e3757140f92a3edaa8e628",
    ),
    (
        "LGPL-2.0-only",
        "885a9901aea6c9467dcd75e1c5a58e1acd4b1db1a7014066bca324327e3510d9",
    ),
    (
        "LGPL-2.0-only",
        "391a1c21b45812119f35229a938fd294df86c19a5819e4946b03d84cd62e03fc",
    ),
    (
        "LGPL-2.1-only",
        "481d31ba711397372bc018837413cdcefe552bc10b66140bcbf4373b6ded0f9b",
    ),
    (
        "LGPL-2.1-only",
        "29399b1b7600dab97483ef661ed9e394094f2e80e6084574ed84480b90b1d501",
    ),
    (
        "LGPL-3.0-only",
        "6a1e21cb1f0adda77c68071a8eeadb804a92ffdcaa150c17f976711652333fa0",
    ),
    ("MPL-1.1", "5f1ccb4053f2814fb5a0eddf290553696fc36409972c358b1ed96669b3c03bcf"),
    ("MPL-2.0", "83b881818f64a5a604eac40dee859b955028dd48eb637becace2c63739abca5a"),
)

# Common aliases for each SPDX identifier.
_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL 2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL 3.0", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License, version 3 or later"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "Unlicense": [],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed")
_ARTICLES = ("", "the", "a")


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` pairs for licence texts (titled and untitled) and notices."""
    names = dict(_NAMES)
    for (code, terms), version in product(_CREATIVE_COMMONS.items(), ("3.0", "4.0")):
        name = f"Creative Commons {terms} {version}"
        names[f"CC-{code}-{version}"] = [
            name,
            f"{name} License",
            f"{name} International License",
        ]
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield "Apache-2.0", _APACHE_HEADER.format(grant=_FOUNDATION_GRANT)
    for identifier, text in LICENSE_TEXTS.items():
        yield identifier, text
        for article, name in product(("", "The"), names[identifier]):
            yield identifier, f"{article} {name}\n\n{text}"
    for identifier, aliases in names.items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for parts in product(
            _SUBJECTS, _VERBS, ["under"], _ARTICLES, [identifier, *aliases]
        ):
            yield identifier, " ".join(parts)
