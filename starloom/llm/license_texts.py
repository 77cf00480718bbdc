"""Templates for matching common licenses by name or by their standard grants and notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license when a file matches ``min_coverage`` of its words."""

    name: str
    label: str
    text: str
    min_coverage: float = 0.7


def phrase_template(text: str, label: str) -> LicenseTemplate:
    """Create a template that requires an exact phrase match."""
    return LicenseTemplate(text, label, text, 1.0)


# Phrases that identify a license family.
FAMILY_PHRASES = (
    phrase_template("cc by", "cc-by"),
    phrase_template("general public license", "gpl"),
    phrase_template("all rights reserved", "reserved"),
)

# Phrases that identify a specific license.
NAME_PHRASES = (
    phrase_template("mit license", "mit"),
    phrase_template("apache license version 2.0", "apache-2.0"),
    phrase_template("apache license 2.0", "apache-2.0"),
    phrase_template("mozilla public license", "mpl"),
    phrase_template("lesser general public license", "lgpl"),
    phrase_template("affero general public license", "agpl"),
    phrase_template("gnu general public license version 2", "gpl-2.0"),
    phrase_template("gnu general public license version 3", "gpl-3.0"),
    phrase_template("creative commons attribution", "cc-by"),
    phrase_template("cc0 1.0", "cc0-1.0"),
    *(
        phrase_template(f"cc by-{terms}", f"cc-by-{terms}")
        for terms in ("sa", "nc", "nd", "nc-sa", "nc-nd")
    ),
    *(
        phrase_template(f"spdx-license-identifier: {label}", label)
        for label in "mit isc apache-2.0 bsd-2-clause bsd-3-clause gpl-2.0 gpl-3.0 mpl-2.0".split()
    ),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""

_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_ZLIB = """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
The origin of this software must not be misrepresented; you must not claim that you wrote the
original software.
"""

GRANT_TEMPLATES = (
    LicenseTemplate("MIT grant", "mit", _MIT),
    LicenseTemplate("ISC grant", "isc", _ISC),
    LicenseTemplate("BSD 2-clause conditions", "bsd-2-clause", _BSD),
    LicenseTemplate("BSD 3-clause conditions", "bsd-3-clause", _BSD + _BSD_ENDORSEMENT),
    LicenseTemplate("Apache 2.0 notice", "apache-2.0", _APACHE),
    LicenseTemplate("GPL 2 notice", "gpl-2.0", _GNU.format("General", "2")),
    LicenseTemplate("GPL 3 notice", "gpl-3.0", _GNU.format("General", "3")),
    LicenseTemplate(
        "LGPL 2.1 notice", "lgpl-2.1", _GNU.format("Lesser General", "2.1")
    ),
    LicenseTemplate("LGPL 3 notice", "lgpl-3.0", _GNU.format("Lesser General", "3")),
    LicenseTemplate("AGPL 3 notice", "agpl-3.0", _GNU.format("Affero General", "3")),
    LicenseTemplate("MPL 2.0 notice", "mpl-2.0", _MPL),
    LicenseTemplate("Unlicense dedication", "unlicense", _UNLICENSE),
    LicenseTemplate("zlib grant", "zlib", _ZLIB),
)

TEMPLATES = FAMILY_PHRASES + NAME_PHRASES + GRANT_TEMPLATES
