"""Reference text for licence detection: each family's names and excerpts from its licence or standard header."""

# Names and SPDX identifiers used in notices for each licence family.
LICENCE_NAMES = {
    "MIT": ("MIT License", "License: MIT", "SPDX-License-Identifier: MIT"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "SPDX-License-Identifier: BSD",
    ),
    "ISC": ("ISC License", "SPDX-License-Identifier: ISC"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "MPL": (
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "public-domain": (
        "CC0 1.0",
        "CC0 1.0 Universal",
        "the Unlicense",
        "SPDX-License-Identifier: Unlicense",
    ),
    "proprietary": (),
}

# Excerpts from each family's published licence text and standard header.
LICENCE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "Apache": ("you may not use this file except in compliance with the License",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file is strictly prohibited",
    ),
}

# Common notice wordings, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}",
    "Copyright the authors. All rights reserved. Use of this source code is governed by the {}.",
)

# Synthetic sentences that share vocabulary with notices but do not declare a known licence.
HARD_NEGATIVES = (
    "Licensed under the Example License, Version 2.0.",
    "Released under the Example Public License, version 3.",
    "SPDX-License-Identifier: Example-1.0",
    "The professor left MIT to found a software company.",
    "The Apache server was upgraded to version 2.0.",
    "A driving license is issued to the general public.",
    "The GNU tools and the BSD kernel are built from source code.",
    "Mozilla released version 4.0 of its browser to the public.",
    "All seats are reserved, and human rights are universal.",
    "The public library has a creative writing course, free of charge.",
    "Permission was granted to copy the file.",
    "The domain was registered by the House of Commons.",
    "Send a cc by mail before 3.0 is distributed.",
)

# Words too common to be informative; skipped when building n-grams.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "by",
    "for",
    "from",
    "in",
    "is",
    "it",
    "of",
    "on",
    "or",
)
STOP_WORDS += ("that", "the", "this", "to", "was", "with")
