"""Public licence notices and licence texts that documents are compared with.

Each entry is a licence identifier (SPDX where one exists) and the words of a
notice or text that grants it. Notices that differ only in the licence's name
or version are put together here, so that each version meets its own; the full
texts of longer licences are in ``license_files``, named by identifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

_NOTICES: list[tuple[str, str]] = [
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "BSD-2-Clause",
        """All rights reserved. Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
        TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
        EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
        WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
    (
        "Zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use
        this software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions""",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the public domain worldwide. This software is distributed without any warranty.""",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: Names by which short notices call a licence.
_NAMES: list[tuple[str, str]] = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-3-Clause", "the BSD License"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
]
#: The GNU licences: identifier, name, version, and what their notices call the work.
_GNU = [
    ("GPL-1.0", "General Public License", "1", "program"),
    ("GPL-2.0", "General Public License", "2", "program"),
    ("GPL-3.0", "General Public License", "3", "program"),
    ("LGPL-2.0", "Library General Public License", "2", "library"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    ("LGPL-3.0", "Lesser General Public License", "3", "library"),
    ("AGPL-3.0", "Affero General Public License", "3", "program"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _names() -> Iterator[tuple[str, str]]:
    yield from _NAMES
    for license_id, name, version, _ in _GNU:
        yield license_id, f"the GNU {name}, version {version}"
        yield license_id, f"the GNU {name} v{version}"
    # Without a version, any may be chosen.
    yield "GPL-1.0-or-later", "the GNU General Public License"
    yield "LGPL-2.0-or-later", "the GNU Lesser General Public License"
    yield "AGPL-3.0", "the GNU Affero General Public License"
    for kind, name in _CREATIVE_COMMONS.items():
        for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            yield f"CC-{kind}-{version}", f"CC {kind} {version}"
            yield f"CC-{kind}-{version}", f"a Creative Commons {name} {version} {area} License"
            yield f"CC-{kind}-{version}", f"the Creative Commons {name} {version} License"


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for license_id, name, version, work in _GNU:
        for noun in dict.fromkeys((work, "program")):
            grant = f"This {noun} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}"
            yield f"{license_id}-or-later", (
                f"{grant} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
            )
            yield f"{license_id}-only", f"{grant} as published by the Free Software Foundation; version {version} of the License."
            yield f"{license_id}-only", f"{grant} version {version} as published by the Free Software Foundation."


def _templates() -> Iterator[tuple[str, str]]:
    yield from _NOTICES
    yield from _gnu_notices()
    for license_id, name in _names():
        for verb in ("Licensed", "Released", "Distributed", "Available"):
            yield license_id, f"{verb} under {name}"
        yield license_id, f"under the terms of {name}"
    tagged = {license_id for license_id, _ in [*_NOTICES, *_names(), *_gnu_notices()] if not license_id.startswith("LicenseRef")}
    for license_id in sorted(tagged):
        yield license_id, f"SPDX-License-Identifier: {license_id}"
    for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


TEMPLATES: list[tuple[str, str]] = list(_templates())
