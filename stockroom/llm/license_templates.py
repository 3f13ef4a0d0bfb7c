"""Default license names and notices used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a license. ``edit_share`` is the fraction of words that may differ in a match.

    Matches of ``base`` templates are counted separately, and their labels are always reported.
    """

    label: str
    text: str
    edit_share: float = 0.0
    base: bool = False


BASE_PHRASES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

# License names and short statements, which must match word for word.
LICENSE_NAMES = {
    "agpl": ["Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": ["SPDX-License-Identifier: Apache"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": [
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "cc-by-nc-sa": [
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "gpl": ["SPDX-License-Identifier: GPL"],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC"],
    "lgpl": ["Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License", "SPDX-License-Identifier: MPL"],
}

# The standard notice or grant of each license. These are fuzzy-matched because copies often vary slightly.
LICENSE_NOTICES = {
    "agpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.
    """,
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
    """,
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.
    """,
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "lgpl": """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
        (at your option) any later version.
    """,
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
        the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:
    """,
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.
    """,
}

TEMPLATES = (
    *(LicenseTemplate(label, text, base=True) for label, text in BASE_PHRASES.items()),
    *(
        LicenseTemplate(label, text)
        for label, texts in LICENSE_NAMES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(label, text, edit_share=0.2)
        for label, text in LICENSE_NOTICES.items()
    ),
)
