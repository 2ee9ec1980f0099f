"""Wording of the common licences: short notices, file headers and full texts.

Versions and variants are templates of their own, named by SPDX identifier.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

#: One short notice for each of the most common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = [("GPL", "1.0"), ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Names in use for each licence. A notice has to hold all words of one, save for ``_FILLERS``.
NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0"],
    "Artistic-1.0-Perl": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD License", "BSD-style license"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0", "CDDL 1.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "EPL 2.0"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL", "GPL"],  # no version named: any applies
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "LGPL 2.0"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "PSF-2.0": ["Python Software Foundation License, Version 2"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
NAMES |= {f"{k}-{v}": [f"{_GNU[k]}, version {v}", f"GNU {k} {v}", f"{k} {v}"] for k, v in _GNU_VERSIONS}
NAMES |= {
    f"CC-{k}-{v}": [f"CC {k} {v}", f"Creative Commons {name} {v} International"]
    for k, name in _CC.items()
    for v in ("2.0", "2.5", "3.0", "4.0")
}

#: Standard file headers.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
    'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
    "ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MIT": "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
}
_GNU_GRANT = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the "
    "{name} along with this program. If not, see http://www.gnu.org/licenses/."
)

_FORMS = (
    "Licensed under the {}",
    "Released under the terms of the {}",
    "This project is licensed under the {} - see the LICENSE file for details",
)
_FILLERS = {"the", "version", "v", "a", "style", "public", "international"}


@dataclass(frozen=True)
class Template:
    """``required`` words must all be in a text that matches. A ``full`` template is
    compared with headers and licence files only, not with single lines or sentences."""

    license: str
    text: str
    required: frozenset[str] = frozenset()
    full: bool = False


#: Words for giving out a work. Before "under" they mean the same as "licensed".
GRANTS = r"\b(?:distributed|released|available|published|provided|offered)\s+under\b"
#: Rewritten in this order before words are cut: other words for "licensed", spellings of "license", "v2" and "GPLv2", "2.0" as "2".
REWRITES = [(GRANTS, "license under"), (r"\blicen[sc](?:e[sd]?|ing)\b", "license"), (r"v(?=[0-9])", " "), (r"(?<=[0-9])[.]0(?![0-9]|[.][0-9])", "")]


def terms(text: str) -> list[str]:
    text = text.lower()
    for pattern, new in REWRITES:
        text = re.sub(pattern, new, text)
    return re.findall(r"(?:[^\W_]|\.(?=\d))+", text)


def _name_words(name: str) -> frozenset[str]:
    return frozenset(terms(name)) - _FILLERS


@cache
def standard_templates() -> tuple[Template, ...]:
    found = []
    for license_, names in NAMES.items():
        for name in names:
            words = _name_words(name) | ({"license"} if license_ != "Unlicense" else set())
            forms = [form.format(name) for form in _FORMS]
            found += [Template(license_, text, words) for text in (name if "icen" in name else f"{name} license", *forms)]
        if not license_.endswith("-or-later"):
            found.append(Template(license_, f"SPDX-License-Identifier: {license_}", frozenset(terms(f"SPDX-License-Identifier: {license_}"))))
    required = {"Apache-2.0": "Apache License 2.0", "MPL-2.0": "Mozilla License 2.0", "BSD-3-Clause": "BSD License", "MIT": "MIT License"}
    for license_, words in required.items():
        found.append(Template(license_, NOTICES[license_], _name_words(words)))
        found.append(Template(license_, HEADERS[license_], _name_words(words), full=license_ in ("Apache-2.0", "MPL-2.0")))
    for kind, version in _GNU_VERSIONS:
        words = _name_words(f"{_GNU[kind]} {version}")
        grant, rest = (t.format(name=_GNU[kind], version=version) for t in (_GNU_GRANT, _GNU_REST))
        found += [Template(f"{kind}-{version}", grant, words), Template(f"{kind}-{version}", grant + rest, words, full=True)]
    texts = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    three = texts["BSD-3-Clause"]
    third, end = three.index("3. Neither"), three.index("THIS SOFTWARE")
    texts["BSD-2-Clause"] = three[:third] + three[end:]
    advertising = (
        "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the organization.\n4."
    )
    texts["BSD-4-Clause"] = three[:third] + advertising + three[third + 2 :]
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0"])
    found += [Template(k, text, full=True) for k, text in texts.items()]
    # the usual choice of two; either licence may be taken
    found.append(Template("Apache-2.0", "Dual-licensed under MIT or Apache-2.0", frozenset(terms("license mit or apache 2.0"))))
    grant = texts["MIT"].split("\n\n")[0]  # often the only paragraph between other comments
    found.append(Template("MIT", grant, frozenset({"permission", "sublicense"})))
    return tuple(found)


def weigh(templates: Iterable[Template]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Weight of each word by how few licences use it, and the TF-IDF vector of each template, of length 1."""
    templates = list(templates)
    counts = [Counter(terms(t.text)) for t in templates]
    users: dict[str, set[str]] = {}
    for t, words in zip(templates, counts, strict=True):
        for w in words:
            users.setdefault(w, set()).add(t.license)
    licenses = len({t.license for t in templates})
    idf = {w: 1 + math.log((1 + licenses) / (1 + len(of))) for w, of in users.items()}
    vectors = []
    for words in counts:
        vector = {w: (1 + math.log(n)) * idf[w] for w, n in words.items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        vectors.append({w: x / length for w, x in vector.items()})
    return idf, vectors
