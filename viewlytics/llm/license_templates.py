"""Default notice templates for license detection."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "share_alike", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """Notice text that identifies a license. A license can have multiple templates."""

    license: str
    category: str
    text: str


def _versioned_names(name: str, short_name: str, version: str) -> list[str]:
    formats = ("{}, version {}", "{} v{}", "{} {}")
    return [
        fmt.format(alias, version) for alias in (name, short_name) for fmt in formats
    ]


# Maps each SPDX id to its category and the aliases used in short notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", ["CC0 1.0", "CC0 license"]),
    "Unlicense": ("public_domain", []),
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "2-Clause BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "3-Clause BSD License"]),
    "Apache-2.0": ("permissive", _versioned_names("Apache License", "Apache", "2.0")),
    "MPL-2.0": (
        "share_alike",
        _versioned_names("Mozilla Public License", "MPL", "2.0"),
    ),
    "GPL-2.0": (
        "share_alike",
        _versioned_names("GNU General Public License", "GNU GPL", "2"),
    ),
    "GPL-3.0": (
        "share_alike",
        _versioned_names("GNU General Public License", "GNU GPL", "3"),
    ),
    "LGPL-2.1": (
        "share_alike",
        _versioned_names("GNU Lesser General Public License", "GNU LGPL", "2.1"),
    ),
    "LGPL-3.0": (
        "share_alike",
        _versioned_names("GNU Lesser General Public License", "GNU LGPL", "3"),
    ),
    "AGPL-3.0": (
        "share_alike",
        _versioned_names("GNU Affero General Public License", "GNU AGPL", "3"),
    ),
    "GFDL-1.3": (
        "share_alike",
        _versioned_names("GNU Free Documentation License", "GNU FDL", "1.3"),
    ),
}

# Creative Commons variants as (code, category, full name).
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "share_alike", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)
_LICENSES |= {
    f"CC-{code}-{version}": (
        category,
        [f"CC {code} {version}", f"Creative Commons {name} {version}"],
    )
    for code, category, name in _CREATIVE_COMMONS
    for version in ("3.0", "4.0")
}

_SHORT_FORMS = ("under {}", "under a {}", "under the {}", "terms of the {}")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Grant clauses and standard file headers, quoted from the published licenses.
_LICENSE_PASSAGES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names
    of its contributors may be used to endorse or promote products derived from this software
    without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
    is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
    source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
    any means.""",
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public License", "3"),
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for common notices, SPDX tags, grant clauses and "All rights reserved"."""
    templates = [
        LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved")
    ]
    for spdx_id, (category, aliases) in _LICENSES.items():
        notices = [fmt.format(alias) for alias in aliases for fmt in _SHORT_FORMS]
        notices.append(f"SPDX-License-Identifier: {spdx_id}")
        if spdx_id in _LICENSE_PASSAGES:
            notices.append(_LICENSE_PASSAGES[spdx_id])
        templates += [LicenseTemplate(spdx_id, category, notice) for notice in notices]
    return templates
