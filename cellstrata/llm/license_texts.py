"""Templates for common licences, and synthetic training data generated from them for the default model."""

from __future__ import annotations

from random import Random

NO_LICENSE = "none"
UNKNOWN_LICENSE = "unknown"

# Notice templates, each with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "This file is distributed under the terms of {}.",
    "The text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Semicolon-separated licence names for each family.
_LICENSE_NAMES = {
    "MIT": "the MIT License; MIT; an MIT-style license; the Expat License",
    "BSD": "the BSD License; BSD-3-Clause; BSD-2-Clause; a BSD-style license; the Simplified BSD License",
    "Apache": "the Apache License, Version 2.0; Apache-2.0; the Apache License; the Apache Software License 1.1",
    "MPL": "the Mozilla Public License, v. 2.0; MPL-2.0; the Mozilla Public License Version 1.1; the MPL",
    "GPL": "the GNU General Public License, version 3; the GNU General Public License v2.0; GPL-3.0-or-later; "
    "GPL-2.0-only; the GNU GPL; GPLv2; GPLv3",
    "LGPL": "the GNU Lesser General Public License, version 3; the GNU Library General Public License; LGPL-2.1; "
    "LGPL-3.0-or-later; the GNU LGPL; LGPLv3",
    "AGPL": "the GNU Affero General Public License, version 3; AGPL-3.0-only; the GNU AGPL; AGPLv3",
    "CC-BY": "CC BY 4.0; CC BY 3.0; CC BY; a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA": "CC BY-SA 4.0; CC BY-SA 3.0; a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-ND": "CC BY-ND 4.0; CC BY-ND 3.0; a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC": "CC BY-NC 4.0; CC BY-NC 3.0; CC BY-NC-SA 4.0; CC BY-NC-ND 4.0; "
    "a Creative Commons Attribution-NonCommercial 4.0 International License; "
    "a Creative Commons Attribution-NonCommercial-ShareAlike License",
    "public-domain": "CC0 1.0; the Unlicense; the CC0 1.0 Universal Public Domain Dedication",
}

# Characteristic sentences from each family's standard headers and licence texts.
_LICENSE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {variant}General Public License as published by the Free Software Foundation",
        )
        for family, variant in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Licences outside the known families, used as training examples for the unknown class.
_OTHER_LICENSE_NAMES = (
    "the Eclipse Public License, version 2.0; the Boost Software License, Version 1.0; the Artistic License 2.0; "
    "the zlib License; the Open Font License 1.1; the European Union Public Licence; the Open Database License; "
    "the GNU Free Documentation License, version 1.3; a commercial license; the Open Government Licence v3.0"
)
_UNKNOWN_NAME_TEMPLATES = (
    "{}",
    "{} 4.0",
    "the {} License",
    "the {} License, Version 2.0",
    "the {} Public License, version 3",
)

# Hard negatives: synthetic sentences that use licence vocabulary without granting or reserving any rights.
_NEGATIVE_EXAMPLES = (
    "She renewed her driving license and released the handbrake under the bridge.",
    "The students at MIT published a general study of public transport, version 3 of which is available now.",
    "An Apache helicopter flew over the commons, and the creative director filmed all of it.",
    "All of the tables are reserved, and the rights of the guests are not in question.",
    "The restaurant is licensed to sell wine, but this work is done by the owner.",
    "The prisoner was released under the terms of an agreement that is not public.",
    "This file holds the source code of the program, and you can use it with or without a test.",
    "The gnu is a large antelope that is distributed over the plains, free of fences.",
    "Version 2.0 of the software runs on BSD and in the Mozilla browser for any domain.",
    "Er kam mit dem Zug in die Stadt, und sie war an der See.",
    "Il a vu la source et on a mis le code en ligne.",
    "No hay nada que ver a la derecha, y el texto no es general.",
)


def templates() -> dict[str, list[str]]:
    """Return the reference notices and excerpts for each licence family."""
    notices = {
        family: _render_notices(names) for family, names in _LICENSE_NAMES.items()
    }
    return {
        family: [*notices.get(family, ()), *_LICENSE_EXCERPTS.get(family, ())]
        for family in _LICENSE_NAMES | _LICENSE_EXCERPTS
    }


def generate_labelled_paragraphs(
    examples_per_family: int = 150, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(family, paragraph)`` training examples.

    Notices are templates augmented with random tokens and surrounding text. Negative examples contain no notice.
    """
    rng = Random(seed)
    templates_by_family = templates()
    common_words = [
        word for sentence in _NEGATIVE_EXAMPLES for word in sentence.split()
    ]
    legal_words = [
        word
        for excerpts in _LICENSE_EXCERPTS.values()
        for excerpt in excerpts
        for word in excerpt.split()
    ]

    def generate_token() -> str:
        return f"x{rng.getrandbits(24)}"

    def generate_filler() -> str:
        sampled_words = rng.choices(
            common_words + legal_words * rng.randint(0, 1),
            k=rng.choice([1, 3, 10, 40, 150]),
        )
        return rng.choice(
            [
                rng.choice(_NEGATIVE_EXAMPLES),
                " ".join(sampled_words),
                " ".join(w for w in sampled_words if len(w) < 5),
            ]
        )

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 5 and rng.random() < 0.3:
            words.insert(rng.randrange(len(words)), generate_token())
        copyright_line = f"Copyright (c) {rng.randint(1995, 2030)} {generate_token()}."
        prefix = rng.choice(
            [
                "",
                "",
                "",
                copyright_line,
                f"{copyright_line} All rights reserved.",
                generate_filler(),
            ]
        )
        return " ".join([prefix, *words, rng.choice(["", "", "", generate_filler()])])

    def generate_unknown_notice() -> str:
        synthetic_name = rng.choice(_UNKNOWN_NAME_TEMPLATES).format(generate_token())
        return rng.choice(
            _render_notices(rng.choice([_OTHER_LICENSE_NAMES, synthetic_name]))
        )

    examples = [
        (family, augment(rng.choice(texts)))
        for family, texts in templates_by_family.items()
        for _ in range(examples_per_family)
    ]
    examples += [
        (UNKNOWN_LICENSE, augment(generate_unknown_notice()))
        for _ in range(2 * examples_per_family)
    ]
    return examples + [
        (NO_LICENSE, generate_filler()) for _ in range(5 * examples_per_family)
    ]


def _render_notices(names: str) -> list[str]:
    return [
        template.format(name)
        for name in names.split("; ")
        for template in _NOTICE_TEMPLATES
    ]
