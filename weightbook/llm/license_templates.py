"""Notice templates for detecting common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public domain", "permissive", "copyleft", "restricted", "reserved")


class Template(NamedTuple):
    """One variant of a license notice. It matches only if all its ``key_words`` are aligned.

    Keywords, such as a name or version, serve only to distinguish licenses with nearly identical
    text. A template that resembles no other license has no keywords.
    """

    license: str
    category: str
    key_words: str
    text: str


# SPDX identifier, category, keywords and common name.
_NAMED_LICENSES = (
    ("MIT", "permissive", "mit", "the MIT License"),
    ("ISC", "permissive", "isc", "the ISC License"),
    ("Apache-2.0", "permissive", "apache 2", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "permissive", "bsd 2", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "bsd 3", "the BSD 3-Clause License"),
    ("MPL-2.0", "copyleft", "mozilla 2", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0", "copyleft", "gnu 2", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "gnu 3", "the GNU General Public License, version 3"),
    (
        "LGPL-2.1",
        "copyleft",
        "lesser 2 1",
        "the GNU Lesser General Public License, version 2.1",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "lesser 3",
        "the GNU Lesser General Public License, version 3",
    ),
    (
        "AGPL-3.0",
        "copyleft",
        "affero 3",
        "the GNU Affero General Public License, version 3",
    ),
    ("CC0-1.0", "public domain", "cc0", "CC0 1.0"),
)

# Creative Commons 4.0 licenses: abbreviated terms, category and full terms.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)

# GNU licenses that share one file header: SPDX identifier, keywords, name and version.
_GNU = (
    ("GPL-2.0", "2", "General", "2"),
    ("GPL-3.0", "3", "General", "3"),
    ("LGPL-2.1", "2 1", "Lesser General", "2.1"),
    ("LGPL-3.0", "lesser 3", "Lesser General", "3"),
    ("AGPL-3.0", "affero 3", "Affero General", "3"),
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# Grant clauses from the license texts, and their standard file headers.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
    "copy of the MPL was not distributed with this file, You can obtain one at"
)
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def standard_templates() -> list[Template]:
    """Return templates for license texts, file headers, one-line notices and SPDX tags."""
    named_licenses = list(_NAMED_LICENSES)
    for terms, category, full_terms in _CREATIVE_COMMONS:
        spdx_id = f"CC-{terms}-4.0"
        named_licenses.append((spdx_id, category, f"cc {terms} 4", f"CC {terms} 4.0"))
        long_name = f"Creative Commons {full_terms} 4.0"
        named_licenses.append((spdx_id, category, f"commons {full_terms} 4", long_name))
    category_by_id = {spdx_id: category for spdx_id, category, _, _ in named_licenses}
    return [
        Template("MIT", "permissive", "", _MIT),
        Template("ISC", "permissive", "", _ISC),
        Template("Apache-2.0", "permissive", "apache 2", _APACHE),
        Template("BSD-2-Clause", "permissive", "", _BSD),
        Template("BSD-3-Clause", "permissive", "endorse", _BSD + _BSD_THIRD_CLAUSE),
        Template("MPL-2.0", "copyleft", "2", _MOZILLA),
        Template("Unlicense", "public domain", "", _UNLICENSE),
        Template("All-Rights-Reserved", "reserved", "", "All rights reserved"),
        *(
            Template(spdx_id, "copyleft", keywords, _GNU_HEADER.format(name, version))
            for spdx_id, keywords, name, version in _GNU
        ),
        *(
            Template(spdx_id, category, keywords, f"{verb} under {name}")
            for spdx_id, category, keywords, name in named_licenses
            for verb in ("Licensed", "Released")
        ),
        *(
            Template(spdx_id, category, spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id, category in category_by_id.items()
        ),
    ]
