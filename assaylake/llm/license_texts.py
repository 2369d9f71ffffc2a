"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from itertools import product

# A short notice is one of these prefixes followed by a license name.
_NOTICE_PREFIXES = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "CC0-1.0": ["CC0 1.0"],
}
# The conditions that Creative Commons licenses combine.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {variant} General Public License as published by the Free Software Foundation, either
    version {version} of the License, or (at your option) any later version."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
    copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
    free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
    code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means."""


def standard_templates() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for short notices, SPDX tags and license grants."""
    names = dict(_LICENSE_NAMES)
    for code in _CC_LICENSES:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        names[f"CC-{code}-4.0"] = [f"CC {code} 4.0", f"a Creative Commons {terms} 4.0"]
    notices = [
        (spdx_id, f"{prefix} {name}")
        for spdx_id in names
        for prefix, name in product(_NOTICE_PREFIXES, names[spdx_id])
    ]
    return [
        *notices,
        *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in names),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("Apache-2.0", _APACHE),
        ("BSD-2-Clause", _BSD),
        ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
        ("MPL-2.0", _MPL),
        ("GPL-2.0", _GNU.format(variant="", version=2)),
        ("GPL-3.0", _GNU.format(variant="", version=3)),
        ("LGPL-3.0", _GNU.format(variant="Lesser", version=3)),
        ("AGPL-3.0", _GNU.format(variant="Affero", version=3)),
        ("Unlicense", _UNLICENSE),
    ]
