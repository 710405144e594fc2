"""Default licence templates by SPDX identifier: published licence texts and generated one-line notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    licence: str
    text: str


# Grant clauses of short licences, and the recommended source file headers of long ones.
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": f"""{_BSD_TEXT} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Licence names and the prefixes combined with them to generate one-line notices.
_GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_LICENCE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "CC0-1.0": "CC0 1.0",
    **{
        licence: f"the {name}, version {version}"
        for licence, (name, version) in _GNU_LICENCES.items()
    },
    **{
        f"CC-BY{terms}-4.0": f"CC BY{terms} 4.0"
        for terms in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")
    },
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

TEMPLATES = (
    *(LicenceTemplate(*entry) for entry in _LICENCE_TEXTS.items()),
    *(
        LicenceTemplate(
            licence, _GNU_NOTICE_TEMPLATE.format(name=name, version=version)
        )
        for licence, (name, version) in _GNU_LICENCES.items()
    ),
    *(
        LicenceTemplate(licence, f"{prefix} {name}.")
        for licence, name in _LICENCE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
)
