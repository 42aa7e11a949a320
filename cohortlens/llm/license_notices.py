"""Texts by which licences are recognised: whole licences, file headers and one-line notices."""

from __future__ import annotations

from importlib.resources import files

#: What notices call each licence.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3", "GNU AGPL version 3", "AGPL 3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD license"),
    "CC0-1.0": ("Creative Commons Zero 1.0 Universal", "CC0 1.0"),
    "GPL-2.0": ("GNU General Public License version 2", "GNU GPL version 2", "GPL 2"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU GPL version 3", "GPL 3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "GNU LGPL version 2.1", "LGPL 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "GNU LGPL version 3", "LGPL 3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    **{f"CC-{code}-{version}": (f"Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License",
                                f"CC {code} {version}")
       for version in ("3.0", "4.0") for code, name in (
           ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
           ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}

_SENTENCES = ("{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
              "This project is licensed under the terms of the {}.", "Distributed under the {}, see the file LICENSE.")

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

_HEADERS = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0",),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms are permitted under the BSD license.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",),
    **{license: (_GNU.format(NAMES[license][0].rpartition(" version ")[0], license.rpartition("-")[2]),)
       for license in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")},
}


def known_notices() -> list[tuple[str, str]]:
    """Pairs of a licence's SPDX name and a text that grants it."""
    found = [(license, form.format(name)) for license, names in NAMES.items() for name in names for form in _SENTENCES]
    found += [(license, f"SPDX-License-Identifier: {license}") for license in NAMES]
    found += [(license, header) for license, headers in _HEADERS.items() for header in headers]
    for file in files(__package__).joinpath("license_texts").iterdir():
        text, license = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt")
        found.append((license, text))
        # The paragraph that grants the rights also stands alone, in headers and readme files.
        found += [(license, part) for part in text.split("\n\n") if license in ("MIT", "ISC") and part.startswith("Permission")]
    return sorted(found)
