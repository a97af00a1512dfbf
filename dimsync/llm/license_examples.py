"""License templates and synthetic labelled paragraphs for training a baseline classifier."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimsync.llm.filler import random_filler_text, random_word
from dimsync.llm.license_scan import NO_LICENSE, UNKNOWN

# Common names for the licenses in each family.
_LICENSE_NAMES = {
    "AGPL": ["the GNU Affero General Public License", "the AGPL"],
    "Apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "BSD": ["the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"],
    "CC-BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ],
    "CC-BY-SA": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike License"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "LGPL": ["the GNU Lesser General Public License", "the LGPL"],
    "MIT": ["the MIT License"],
    "MPL": ["the Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "the Unlicense"],
}
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
    "Available under",
]

# Excerpts from each family's standard license notices.
_NOTICES = {
    "AGPL": ["SPDX-License-Identifier: AGPL-3.0"],
    "Apache": [
        "SPDX-License-Identifier: Apache-2.0",
        "You may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ],
    "GPL": [
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "MPL": [
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Synthetic sentences that share vocabulary with notices but do not grant a license.
_HARD_NEGATIVES = [
    "The clerk asked to see a fishing license.",
    "She is a licensed electrician.",
    "He studied physics at MIT.",
    "Er kam mit dem Zug.",
    "The Apache server was restarted.",
    "The park is open to the general public.",
    "All seats are reserved.",
    "They marched for the rights of all workers.",
    "The album was released under another name.",
    "Version 2.0 of the software was released in May.",
    "A gnu is a large antelope.",
    "The engine holds 250 cc by design.",
    "They moved to Raleigh, NC.",
    "Elle aime sa maison.",
    "This work is available in the library.",
    "Mozilla published a new browser.",
    "The domain name is free of charge.",
]


def license_templates() -> dict[str, list[str]]:
    """Return the notice templates used to confirm predictions, keyed by license family."""
    return {
        family: [
            f"{prefix} {name}."
            for name in _LICENSE_NAMES.get(family, [])
            for prefix in _NOTICE_PREFIXES
        ]
        + _NOTICES.get(family, [])
        for family in sorted({*_LICENSE_NAMES, *_NOTICES})
    }


def generate_synthetic_paragraphs(
    spark: SparkSession, num_rows: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``family`` rows: perturbed templates, unknown licenses and prose."""
    rng = random.Random(seed)
    templates = license_templates()
    vocabulary = sorted(
        {
            word
            for texts in templates.values()
            for text in texts
            for word in text.split()
        }
    )
    rows = []
    for _ in range(num_rows):
        family = rng.choices(
            [rng.choice(list(templates)), UNKNOWN, NO_LICENSE], [6, 1, 3]
        )[0]
        if family == NO_LICENSE:
            distractors = rng.sample(vocabulary, rng.randint(0, 4))
            distractor_text = " ".join(
                f"{word} {random_filler_text(rng, 1, 5)}" for word in distractors
            )
            body = rng.choice([rng.choice(_HARD_NEGATIVES), distractor_text])
        else:
            body = _perturb_notice(
                rng, rng.choice(templates.get(family) or [_random_unknown_license(rng)])
            )
        padding = (rng.choice(["", random_filler_text(rng, 1, 25)]) for _ in range(2))
        rows.append({"text": f" {body} ".join(padding), "family": family})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _random_unknown_license(rng: random.Random) -> str:
    suffix = rng.choice(
        ["License", "Public License", "Software License", "Open License"]
    )
    return f"{rng.choice(_NOTICE_PREFIXES)} the {random_word(rng, 5).capitalize()} {suffix}."


def _perturb_notice(rng: random.Random, notice: str) -> str:
    """Mimic real notices by randomly dropping a word or adding a version or copyright line."""
    words = notice.split()
    if len(words) > 12 and rng.random() < 0.5:
        del words[rng.randrange(10)]
    if "under" in words and rng.random() < 0.4:
        words.append(f"version {rng.choice(['1.0', '2', '2.0', '2.1', '3', '3.0'])}")
    if rng.random() < 0.2:
        copyright_line = f"Copyright (c) {rng.randint(1990, 2025)} {random_word(rng)}."
        words.insert(0, copyright_line + rng.choice(["", " All rights reserved."]))
    return " ".join(words)
