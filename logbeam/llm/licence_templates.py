"""Public licence texts and notices to compare documents with.

Known are the licences of ``TEMPLATES``.  Names without a version stand for
notices that give none.  Of the GNU licences the terms are compared, without
preamble and appendix, since those are nearly the same in all of them.
"""

from __future__ import annotations

import pkgutil


def _stored(name: str) -> str:
    return pkgutil.get_data(__package__, f"licence_texts/{name}.txt").decode("utf-8")


def _terms(name: str) -> str:
    """What stands between the last heading of the terms and their end."""
    text = _stored(name).partition("END OF TERMS AND CONDITIONS")[0]
    return text.rpartition("TERMS AND CONDITIONS")[2]


def _affero_terms() -> str:
    """Those of GPL-3.0 under the other name, with a section 13 of their own."""
    before, _, rest = _terms("GPL-3.0").partition("  13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("  14. Revised Versions of this License."):]
    renamed = lambda text: " ".join(text.split()).replace("GNU General Public", "GNU Affero General Public")
    return f"{renamed(before)}\n{_AFFERO_13}\n{renamed(after)}"


_AFFERO_13 = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software. This
Corresponding Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work.
The terms of this License will continue to apply to the part which is the covered work, but the work with which it is
combined will remain governed by version 3 of the GNU General Public License."""


def _statements(*names: str) -> tuple[str, ...]:
    return tuple(f"{verb} under {name}." for name in names for verb in ("Released", "Licensed"))


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """Notices of a GNU licence, by the wording of the files it covers."""
    work = "library" if "Lesser" in name or "Library" in name else "program"
    short = version.removesuffix(".0")
    grant = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {name}"
    later = f"{grant} as published by the Free Software Foundation, either version {short} of the License, or (at your option) any later version."
    warranty = f"""This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
    return (
        f"This work is licensed under the {name}, version {short}.",
        later,
        f"{later}\n{warranty}\nYou should have received a copy of the {name} along with this {work}.",
        f"{grant} version {short} as published by the Free Software Foundation.",
        f"{grant} as published by the Free Software Foundation; version {short} of the License.",
        *_statements(f"the {name}, version {short}", f"the {name} v{short}", f"version {short} of the {name}",
                     *([f"the {name} v{version}", f"the {name}, version {version}"] if version != short else [])),
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    ports = {"": "", "1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    made = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version, port in ports.items():
            short = " ".join(filter(None, (kind, version)))
            long = " ".join(filter(None, ("-".join(parts[p] for p in kind.split("-")), version)))
            made["-".join(filter(None, ("CC", kind, version)))] = (
                *_statements(f"CC {short}", f"a Creative Commons {long} License"),
                f"This work is licensed under a Creative Commons {' '.join(filter(None, (long, port)))} License.",
            )
    return made


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so"""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_ISC_NOTICE = "provided that the above copyright notice and this permission notice appear in all copies."

_GPL, _LGPL = "GNU General Public License", "GNU Lesser General Public License"
_LIBRARY, _AGPL = "GNU Library General Public License", "GNU Affero General Public License"

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        *_statements("the MIT License"),
        f"""{_MIT_GRANT}, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_MIT_WARRANTY}""",
    ),
    "MIT-0": (f"{_MIT_GRANT}.\n{_MIT_WARRANTY}", *_statements("the MIT No Attribution License", "the MIT-0 License")),
    "ISC": (f"{_ISC_GRANT}, {_ISC_NOTICE}", f"{_ISC_GRANT}, {_ISC_NOTICE}\n{_ISC_WARRANTY}", *_statements("the ISC License")),
    "0BSD": (f"{_ISC_GRANT}.\n{_ISC_WARRANTY}", *_statements("the Zero-Clause BSD License", "the 0BSD License")),
    "BSD": _statements("the BSD License", "a BSD-style license"),
    "BSD-2-Clause": (
        f"{_BSD_2}\n{_BSD_WARRANTY}",
        *_statements("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
    ),
    "BSD-3-Clause": (
        f"{_BSD_2}\n3. {_BSD_NAMES}\n{_BSD_WARRANTY}",
        *_statements("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"),
    ),
    "BSD-4-Clause": (
        f"{_BSD_2}\n{_BSD_ADVERTISING}\n4. {_BSD_NAMES}\n{_BSD_WARRANTY}",
        *_statements("the BSD 4-Clause License", "the 4-Clause BSD License", "the Original BSD License"),
    ),
    "Apache": _statements("the Apache License"),
    "Apache-1.1": _statements("the Apache License, Version 1.1", "the Apache Software License, Version 1.1"),
    "Apache-2.0": (
        *_statements("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
        _stored("Apache-2.0").partition("END OF TERMS AND CONDITIONS")[0],
    ),
    "GPL": _statements(f"the {_GPL}", "the GNU GPL", "the GPL", "the terms of the GPL"),
    "GPL-1.0": (*_gnu(_GPL, "1.0"), _terms("GPL-1.0")),
    "GPL-2.0": (*_gnu(_GPL, "2.0"), *_statements("the GNU GPL v2", "the GPL v2", "the GPLv2 License"), _terms("GPL-2.0")),
    "GPL-3.0": (*_gnu(_GPL, "3.0"), *_statements("the GNU GPL v3", "the GPL v3", "the GPLv3 License"), _terms("GPL-3.0")),
    "LGPL": _statements(f"the {_LGPL}", "the GNU LGPL", "the LGPL", "the terms of the LGPL"),
    "LGPL-2.0": (*_gnu(_LIBRARY, "2.0"), *_gnu(_LGPL, "2.0"), _terms("LGPL-2.0")),
    "LGPL-2.1": (*_gnu(_LGPL, "2.1"), _terms("LGPL-2.1")),
    "LGPL-3.0": (*_gnu(_LGPL, "3.0"), _stored("LGPL-3.0")),
    "AGPL": _statements(f"the {_AGPL}", "the GNU AGPL", "the AGPL", "the terms of the AGPL"),
    "AGPL-3.0": (*_gnu(_AGPL, "3.0"), *_statements("the GNU AGPL v3", "the AGPL v3", "the AGPLv3 License"), _affero_terms()),
    "GFDL-1.2": (*_statements("the GNU Free Documentation License, Version 1.2"), _stored("GFDL-1.2")),
    "GFDL-1.3": (*_statements("the GNU Free Documentation License, Version 1.3"), _stored("GFDL-1.3")),
    "MPL": _statements("the Mozilla Public License"),
    "MPL-1.1": (
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/""",
        *_statements("the Mozilla Public License, version 1.1", "the MPL 1.1"),
        _stored("MPL-1.1"),
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        *_statements("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"),
        _stored("MPL-2.0"),
    ),
    "Artistic-1.0": (*_statements("the Artistic License"), _stored("Artistic-1.0")),
    "Artistic-2.0": _statements("the Artistic License 2.0", "the Artistic License, version 2.0"),
    "EPL-1.0": _statements("the Eclipse Public License 1.0", "the Eclipse Public License, version 1.0", "the Eclipse Public License v1.0"),
    "EPL-2.0": _statements("the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0"),
    "Unlicense": (
        """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
        *_statements("the Unlicense"),
    ),
    "CC0-1.0": (*_statements("CC0 1.0", "the CC0 1.0 Universal License"), _stored("CC0-1.0")),
    **_creative_commons(),
}
