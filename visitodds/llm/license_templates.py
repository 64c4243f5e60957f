"""Text templates for license notices and license files, by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Format strings for one-line notices; the placeholder is the license name.
_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
)

# Common names and titles of each license.
_LICENSE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License - v 2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": ("Unlicense",),
}

# GNU licenses as (abbreviation, name, version, date in the title).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2", "June 1991"),
    ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
)

# Creative Commons 4.0 variants and the full names of their elements.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Grant clauses for licenses whose texts and headers don't state the license name on a separate line.
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_GRANTS = {
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}


def _generate_templates() -> Iterator[tuple[str, str]]:
    aliases_by_id = dict(_LICENSE_NAMES)
    for abbrev, name, version, date in _GNU_LICENSES:
        spdx_id = f"{abbrev}-{float(version)}"
        aliases_by_id[spdx_id] = (
            f"{name}, version {version}",
            f"{name} v{float(version)}",
            f"{abbrev}v{version}",
        )
        yield spdx_id, f"{name} Version {version}, {date}"
        yield spdx_id, _GNU_GRANT.format(name, version)
        yield from (
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}-{scope}")
            for scope in ("only", "or-later")
        )
    for variant in _CC_VARIANTS:
        title = "-".join(_CC_ELEMENTS[element] for element in variant.split("-"))
        aliases_by_id[f"CC-{variant}-4.0"] = (
            f"CC {variant} 4.0",
            f"Creative Commons {title} 4.0 International License",
        )
    for spdx_id, aliases in aliases_by_id.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield from (
            (spdx_id, notice_format.format(name))
            for name in aliases
            for notice_format in _NOTICE_FORMATS
        )
    yield from _GRANTS.items()


TEMPLATES = tuple(_generate_templates())
