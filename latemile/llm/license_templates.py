"""Default templates for the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    name: str
    text: str


# Standard notices and key clauses of public licenses, labeled with their SPDX identifiers where available.
TEMPLATES = (
    LicenseTemplate("MIT", "released", "Released under the MIT License."),
    LicenseTemplate("MIT", "licensed", "Licensed under the MIT License."),
    LicenseTemplate(
        "MIT",
        "grant",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ),
    LicenseTemplate(
        "Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate(
        "Apache-2.0",
        "header",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied.""",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "conditions",
        _BSD_CONDITIONS := """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "conditions",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "ISC",
        "grant",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "header",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    *(
        template
        for family, title, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
        for template in (
            LicenseTemplate(
                f"{family}-only",
                "notice",
                f"This work is licensed under the GNU {title} Public License, version {version}.",
            ),
            LicenseTemplate(
                f"{family}-or-later",
                "header",
                f"""This program is free software: you can redistribute it and/or modify it under the terms of the
                GNU {title} Public License as published by the Free Software Foundation, either version {version} of
                the License, or (at your option) any later version.""",
            ),
        )
    ),
    *(
        template
        for code, title in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for template in (
            LicenseTemplate(f"CC-{code}-4.0", "mark", f"Licensed under CC {code} 4.0."),
            LicenseTemplate(
                f"CC-{code}-4.0",
                "notice",
                f"This work is licensed under a Creative Commons {title} 4.0 International License.",
            ),
        )
    ),
    LicenseTemplate("CC0-1.0", "mark", "This work is marked with CC0 1.0 Universal."),
    LicenseTemplate(
        "Unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("LicenseRef-Proprietary", "notice", "All rights reserved."),
)
