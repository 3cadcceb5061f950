"""Text templates for common licenses and license notices."""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive. "reserved" comes first so that any license in the same document takes
# precedence over a plain "All rights reserved" notice.
CATEGORIES = ("reserved", "public_domain", "permissive", "copyleft", "restricted")


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text or notice to match against.

    ``key_words`` distinguish it from similar templates and must all appear in the alignment. ``is_tight`` requires
    a contiguous match with no inserted words, and is used for license names rather than prose.
    """

    license_id: str
    category: str
    text: str
    key_words: str
    is_tight: bool = False


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so, all subject to the following:"""

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be
misrepresented; you must not claim that you wrote the original software."""

# (license id, qualifier before "General" in the name, version, date below the title of the full text)
_GNU_LICENSES = (
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero", "3", "19 November 2007"),
)
# (abbreviation, full name, category)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_gnu_templates(
    license_id: str, variant: str, version: str, date: str
) -> list[LicenseTemplate]:
    name = f"GNU {variant} General Public License"
    notices = (
        _GNU.format(name=name, version=version),
        f"licensed under the {name}, version {version}",
        f"{name} Version {version}, {date}",
    )
    return [
        LicenseTemplate(
            license_id, "copyleft", text, f"GNU {variant} General {version}"
        )
        for text in notices
    ]


def _build_creative_commons_templates(
    abbreviation: str, full_name: str, category: str, version: str
) -> list[LicenseTemplate]:
    names = (f"CC {abbreviation} {version}", f"Creative Commons {full_name} {version}")
    return [
        LicenseTemplate(
            f"CC-{abbreviation}-{version}", category, f"licensed under {name}", name
        )
        for name in names
    ]


def _build_spdx_template(template: LicenseTemplate) -> LicenseTemplate:
    """Build a template for the one-line SPDX tag that identifies the same license in source files."""
    tag = f"SPDX-License-Identifier: {template.license_id}"
    return LicenseTemplate(
        template.license_id, template.category, tag, tag, is_tight=True
    )


_BASE_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT, "granted restriction"),
    LicenseTemplate(
        "MIT", "permissive", "Released under the MIT License.", "MIT License"
    ),
    LicenseTemplate("ISC", "permissive", _ISC, "fee granted"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD, "binary retain"),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "Released under the BSD 2-Clause License.",
        "BSD 2",
    ),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}", "binary endorse"
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "Released under the BSD 3-Clause License.",
        "BSD 3",
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE, "Apache 2"),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0.",
        "Apache 2",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Apache License Version 2.0, January 2004",
        "Apache 2 2004",
    ),
    LicenseTemplate("BSL-1.0", "permissive", _BOOST, "organization transmit"),
    LicenseTemplate(
        "BSL-1.0",
        "permissive",
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost",
    ),
    LicenseTemplate("Zlib", "permissive", _ZLIB, "freely misrepresented"),
    LicenseTemplate(
        "EPL-2.0",
        "copyleft",
        "under the terms of the Eclipse Public License 2.0",
        "Eclipse 2",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA, "Mozilla 2"),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "Licensed under the Mozilla Public License 2.0.",
        "Mozilla 2",
    ),
    LicenseTemplate("Unlicense", "public_domain", _UNLICENSE, "unencumbered domain"),
    LicenseTemplate("CC0-1.0", "public_domain", "Released under CC0 1.0.", "CC0"),
    LicenseTemplate(
        "All-Rights-Reserved", "reserved", "All rights reserved.", "rights reserved"
    ),
    *[template for spec in _GNU_LICENSES for template in _build_gnu_templates(*spec)],
    *[
        template
        for spec in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(*spec, version)
    ],
)
COMMON_LICENSES = (
    *_BASE_TEMPLATES,
    *dict.fromkeys(
        _build_spdx_template(template)
        for template in _BASE_TEMPLATES
        if template.category != "reserved"
    ),
)
