"""Standard notices, full texts and excerpts of common licenses, keyed by SPDX identifier."""

import re

from artloom.llm import license_texts

PROPRIETARY_LICENSE = "LicenseRef-Proprietary"
# Tokens that distinguish license names, in addition to those in the SPDX identifiers.
QUALIFIERS = (
    "1 2 3 4 5 6 7 8 9 affero attribution commercial derivatives gnu lesser library mozilla noderivatives noderivs "
    "noncommercial sharealike"
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_CONDITIONS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
    "OTHER DEALINGS IN THE SOFTWARE."
)
_AFFERO_PREAMBLE = (
    "Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on the "
    "software, and (2) offer you this License which gives you legal permission to copy, distribute and/or modify the "
    "software. A secondary benefit of defending all users' freedom is that improvements made in alternate versions of "
    "the program, if they receive widespread use, become available for other developers to incorporate. Many "
    "developers of free software are heartened and encouraged by the resulting cooperation. However, in the case of "
    "software used on network servers, this result may fail to come about. The GNU General Public License permits "
    "making a modified version and letting the public access it on a server without ever releasing its source code to "
    "the public. The GNU Affero General Public License is designed specifically to ensure that, in such cases, the "
    "modified source code becomes available to the community. It requires the operator of a network server to provide "
    "the source code of the modified version running there to the users of that server. Therefore, public use of a "
    "modified version, on a publicly accessible server, gives the public access to the source code of the modified "
    "version. An older license, called the Affero General Public License and published by Affero, was designed to "
    "accomplish similar goals. This is a different license, not a version of the Affero GPL, but Affero has released "
    "a new version of the Affero GPL which permits relicensing under this license."
)
_AFFERO_NETWORK_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software. This Corresponding Source "
    "shall include the Corresponding Source for any work covered by version 3 of the GNU General Public License that "
    "is incorporated pursuant to the following paragraph."
)


def _build_name_phrases(*names: str) -> tuple[str, ...]:
    phrases = (
        "Licensed under {}.",
        "Released under {}.",
        "This work is licensed under {}.",
    )
    return tuple(phrase.format(name) for name in names for phrase in phrases)


def _build_gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (
        *_build_name_phrases(f"the GNU {name}, version {version}"),
        _GNU_NOTICE.format(name=name, version=version),
    )


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    acceptance_clause = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        f'conditions of this Creative Commons {name} 4.0 International Public License ("Public License").'
    )
    return (
        *_build_name_phrases(
            f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
        ),
        acceptance_clause,
    )


def _build_affero_text() -> str:
    """Approximate the AGPL text so that copies are not misclassified as the GPL, which shares most of its wording."""
    text = re.sub(
        r"(?i)GNU (?=General)", "GNU Affero ", " ".join(license_texts.GPL_3.split())
    )
    text = re.sub(
        r"To protect your rights, .*?(?= The precise terms)", _AFFERO_PREAMBLE, text
    )
    text = text.replace(
        "13. Use with the GNU Affero General Public License.", _AFFERO_NETWORK_CLAUSE
    )
    return text.replace("29 June 2007", "19 November 2007")


_TEMPLATES_BY_LICENSE = {
    "AGPL-3.0": _build_gnu_templates("Affero General Public License", "3"),
    "Apache-2.0": (
        *_build_name_phrases("the Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        license_texts.APACHE_2,
        license_texts.APACHE_2.partition("APPENDIX:")[0],
    ),
    "BSD-2-Clause": (
        *_build_name_phrases("the BSD 2-Clause License"),
        _BSD_TERMS,
        f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        *_build_name_phrases("the BSD 3-Clause License"),
        f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}",
        _BSD_THIRD_CLAUSE,
        f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": (*_build_name_phrases("CC0 1.0 Universal"), license_texts.CC0_1),
    "GPL-2.0": (
        *_build_gnu_templates("General Public License", "2"),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        license_texts.GPL_2,
    ),
    "GPL-3.0": (
        *_build_gnu_templates("General Public License", "3"),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        license_texts.GPL_3,
    ),
    "ISC": (
        *_build_name_phrases("the ISC License"),
        _ISC_GRANT,
        f"{_ISC_GRANT} {_ISC_DISCLAIMER}",
    ),
    "LGPL-3.0": (
        *_build_gnu_templates("Lesser General Public License", "3"),
        license_texts.LGPL_3,
    ),
    "MIT": (
        *_build_name_phrases("the MIT License"),
        _MIT_GRANT,
        f"{_MIT_GRANT} {_MIT_CONDITIONS}",
    ),
    "MPL-2.0": (
        *_build_name_phrases("the Mozilla Public License 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        license_texts.MPL_2,
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        license_texts.UNLICENSE,
    ),
    # Without their own templates, these would be misclassified as the similar licenses above.
    "0BSD": (f"{_ISC_GRANT.partition(', provided')[0]}. {_ISC_DISCLAIMER}",),
    "GPL-1.0": (license_texts.GPL_1,),
    "LGPL-2.0": (
        *_build_gnu_templates("Library General Public License", "2"),
        license_texts.LGPL_2,
    ),
    "LGPL-2.1": (
        *_build_gnu_templates("Lesser General Public License", "2.1"),
        license_texts.LGPL_2_1,
    ),
    "MPL-1.1": (license_texts.MPL_1_1,),
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (name, text)
        for name, texts in _TEMPLATES_BY_LICENSE.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ),
    (PROPRIETARY_LICENSE, "All rights reserved."),
)
