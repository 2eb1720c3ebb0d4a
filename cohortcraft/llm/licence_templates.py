"""Wordings by which files state their licence: notices, SPDX lines, standard headers, titles and full texts."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """A wording of a licence. A text without all words of ``needed`` states another licence or version."""

    licence: str
    text: str
    needed: str = ""


#: The notices that name the common licences, as they appear in headers and licence files.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_NEEDED = {
    "Apache-2.0": "apache", "MIT": "mit", "GPL-3.0": "3", "GPL-2.0": "2", "LGPL-3.0": "lesser 3", "MPL-2.0": "mozilla",
    "BSD-3-Clause": "3-clause", "CC-BY-4.0": "by", "CC-BY-SA-4.0": "by-sa", "CC-BY-NC-4.0": "by-nc",
}
_SPDX = ["Apache-2.0", "MIT", "ISC", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"]
#: Licence, name, version and date of the title, what the header calls the work.
_GNU = [
    ("GPL-2.0", "General", "2", "June 1991", "program"), ("GPL-3.0", "General", "3", "29 June 2007", "program"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999", "library"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007", "library"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007", "program"),
]
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_APACHE_TERMS = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
for the specific language governing permissions and limitations under the License."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_CC_TITLES = {"CC-BY-4.0": "Attribution", "CC-BY-SA-4.0": "Attribution-ShareAlike", "CC-BY-NC-4.0": "Attribution-NonCommercial"}


def _gnu(licence: str, name: str, version: str, date: str, work: str) -> list[Template]:
    """Title, SPDX lines, and the header with and without its further paragraphs and postal address."""
    grant = f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version."""
    rest = f"""This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more
    details. You should have received a copy of the GNU {name} Public License along with this {work}"""
    by_web = "If not, see <https://www.gnu.org/licenses/>."
    by_post = "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
    needed = f"{version} {name}"
    ids = [f"{licence}{end}" for end in ("", "-only", "-or-later")]
    return [
        *[Template(licence, text, needed) for text in (
            grant, f"{grant} {rest}. {by_web}", f"{grant} {rest}; {by_post}", f"GNU {name} Public License Version {version}, {date}",
            f"Licensed under the GNU {name} Public License, version {version}.")],
        *[Template(licence, f"SPDX-License-Identifier: {i}", f"SPDX-License-Identifier {i}") for i in ids],
    ]


def standard_templates() -> list[Template]:
    """All known wordings of all known licences."""
    return [
        *[Template(licence, text, _NEEDED[licence]) for licence, text in NOTICES.items()],
        *[Template(i, f"SPDX-License-Identifier: {i}", f"SPDX-License-Identifier {i}") for i in _SPDX],
        *[t for row in _GNU for t in _gnu(*row)],
        Template("Apache-2.0", _APACHE, "apache"), Template("Apache-2.0", f"{_APACHE} {_APACHE_TERMS}", "apache"),
        Template("MPL-2.0", _MPL, "mozilla"), Template("MIT", "MIT License", "mit license"), Template("ISC", "ISC License", "isc license"),
        *[Template(licence, f"{title} 4.0 International", f"{title} 4.0") for licence, title in _CC_TITLES.items()],
        *[Template(path.stem, path.read_text("utf-8"), "sharealike" if path.stem == "CC-BY-SA-4.0" else "")
          for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))],
    ]
