"""Built-in license texts, keyed by SPDX identifier, that the license scan can use without a catalog."""

from itertools import product

# Full texts of short licenses and standard headers of long ones.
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
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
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
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted,
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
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
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Standard GNU license header template, and the names and versions substituted into it.
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
"""
_GNU_LICENSES = {
    "AGPL-3.0-or-later": ("Affero General Public License", "3"),
    "GPL-2.0-or-later": ("General Public License", "2"),
    "GPL-3.0-or-later": ("General Public License", "3"),
    "LGPL-2.1-or-later": ("Lesser General Public License", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General Public License", "3"),
}

# The `digest` that the scan reports for the full published text of each long license.
LONG_LICENSE_DIGESTS = {
    "4b1b74ddbefacab54af5af90a0b7c358": "Apache-2.0",
    "7505990f5741d0952f5e7b8b1b65322f": "Apache-2.0",  # without the appendix
    "174d6ece3e93e7b370586b3400dc8a13": "Artistic-1.0-Perl",
    "8287ae498c8dc8968787f4c2509df80a": "CC0-1.0",
    "7fdb82471f273ed9ee5b51bc88ccadfb": "GFDL-1.2-only",
    "421254e3adcddb49041da01a8109bf09": "GFDL-1.3-only",
    "da164cb860ea482e1acac4c236903f6d": "GPL-1.0-only",
    "abe7b4a5967e612236d65f42710d0427": "GPL-1.0-only",  # without the appendix
    "b7acb4605369b97dc2d2577283354977": "GPL-2.0-only",
    "5022ffed095793ad54b29f26af63a9ae": "GPL-2.0-only",  # without the appendix
    "8e1c6ce1e4f75fe181fad2624ef58ca9": "GPL-3.0-only",
    "c3c1735f8d510b37e1b6a654f8b996d2": "GPL-3.0-only",  # without the appendix
    "3d07409341aedff7707e730600a6b625": "LGPL-2.0-only",
    "89096563f57012c6a37a8724131205d1": "LGPL-2.0-only",  # without the appendix
    "8f4310fdd06ac4d1157d7b1de47ddff8": "LGPL-2.1-only",
    "d0b5901191e32c134820991fadde58a5": "LGPL-2.1-only",  # without the appendix
    "70d056ace03353d26c4fb644b1c5a231": "LGPL-3.0-only",
    "f70cded8dbbc2ccd9b9a3fb042df7311": "MPL-1.1",
    "1e732a580cf4d5062c680663d88f79dd": "MPL-2.0",
}

# License names used in titles and notices, in addition to the SPDX identifier.
_LICENSE_NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0-only": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.3-only": "GNU Free Documentation License, version 1.3",
    "GPL-2.0-only": "GNU General Public License, version 2",
    "GPL-3.0-only": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1-only": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0-only": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "Unlicense": "Unlicense",
}

# Conditions, combinations and versions used to generate the Creative Commons license names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# One-line notices have the form "<subject> <verb> under <article> <name>".
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def build_license_variants() -> dict[str, list[str]]:
    """Map each license ID to its text, with and without a title, and the notices that name it."""
    variants = {license_id: [text] for license_id, text in _LICENSE_TEXTS.items()}
    for license_id, name in (_LICENSE_NAMES | _build_creative_commons_names()).items():
        titles = (name, f"The {name}", f"The {name} ({license_id})")
        texts = variants.setdefault(license_id, [])
        texts += ["\n".join(parts) for parts in product(titles, texts)]
        texts += map(
            " ".join,
            product(
                _NOTICE_SUBJECTS,
                _NOTICE_VERBS,
                ["under"],
                _NOTICE_ARTICLES,
                [license_id, name],
            ),
        )
        texts.append(f"SPDX-License-Identifier: {license_id}")
    for license_id, (name, version) in _GNU_LICENSES.items():
        variants[license_id] = [
            _GNU_HEADER.format(work=work, name=name, version=version)
            for work in ("program", "library", "file")
        ]
    return variants


def _build_creative_commons_names() -> dict[str, str]:
    return {
        f"CC-{code}-{version}": " ".join(
            [
                "Creative Commons",
                *map(_CC_CONDITIONS.get, code.split("-")),
                version,
                "License",
            ]
        )
        for code, version in product(_CC_COMBINATIONS, _CC_VERSIONS)
    }
