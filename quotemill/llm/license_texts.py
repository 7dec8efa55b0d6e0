"""Training data for the licence scanner: public licence names, key phrases and hard negatives."""

from itertools import product

UNKNOWN = "unknown"

# The names by which notices cite each family of licences.
LICENSE_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC License"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ],
    "AGPL": ["GNU Affero General Public License", "AGPL"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0", "Unlicense"],
}

# Phrases from the licence texts and their standard headers.
LICENSE_PHRASES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without",
        "Redistributions of source code must retain the above copyright",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any",
        "SPDX-License-Identifier: ISC",
    ],
    "MPL": ["If a copy of the MPL was not distributed with this"],
    "public-domain": [
        "released into the public domain",
        "dedicated to the public domain",
    ],
    "all-rights-reserved": [
        "All rights reserved",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
    ],
}

# Sentence templates for citing a licence, and version suffixes that may follow its name.
_CITATION_TEMPLATES = [
    "{}",
    "See the {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "Distributed under the terms of the {}",
    "Text is available under the {}",
    "it under the terms of the {} as published by",
    "Copyright 2020 the authors. Use is subject to the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
_VERSIONS = ["", ", Version 2.0", ", version 3", " 4.0"]

# Hard negatives: made-up licence names and sentences that only resemble a known notice.
_OTHER_NAMES = [
    "Example Public License",
    "Community Software License",
    "same terms",
    "state law",
]
_HARD_NEGATIVES = [
    "She studied at MIT and got her driving license in the same year",
    "Er kam mit dem Zug",
    "The Apache server runs version 2.0 on BSD",
    "The general public may use the library free of charge",
    "All seats are reserved, and human rights apply to all",
    "The engine has 50 cc and is driven by a belt",
    "A creative approach to the commons needs no attribution",
    "Permission is granted to any person who asks for a copy of the notice",
    "The source code and the binary are in this file",
    "The GNU project publishes free software and documentation",
    "The domain is open to the public and dedicated to research",
    "This part of the publication is confidential",
]


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for each licence name and phrase used to confirm predictions."""
    return [
        (family, text)
        for family, texts in (*LICENSE_NAMES.items(), *LICENSE_PHRASES.items())
        for text in texts
    ]


def build_training_examples() -> list[tuple[str, str]]:
    """Return labelled citations of each name, with phrases and negatives oversampled to match."""
    citation_variants = list(product(_CITATION_TEMPLATES, _VERSIONS))
    citation_examples = [
        (family, citation.format(name + version))
        for family, names in (LICENSE_NAMES | {UNKNOWN: _OTHER_NAMES}).items()
        for name, (citation, version) in product(names, citation_variants)
    ]
    phrases = LICENSE_PHRASES | {UNKNOWN: _HARD_NEGATIVES}
    return citation_examples + [
        (family, text)
        for family in phrases
        for text in phrases[family]
        for _ in citation_variants
    ]
