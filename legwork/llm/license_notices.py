"""Licence notice templates and labelled training paragraphs, by licence family."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from legwork.llm.frames import literal_rows

UNKNOWN = "unknown"

# Common names for the licences in each family.
_LICENSE_ALIASES = {
    "AGPL": ("the GNU Affero General Public License", "the AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
    "Boost": (
        "the Boost Software License, Version 1.0",
        "the Boost Software License",
        "BSL-1.0",
    ),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "EPL": ("the Eclipse Public License 2.0", "the Eclipse Public License", "EPL-2.0"),
    "GFDL": ("the GNU Free Documentation License", "the GFDL", "GFDL-1.3"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("the ISC License", "an ISC-style license", "ISC"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "public-domain": ("CC0 1.0", "the Unlicense", "the CC0 Public Domain Dedication"),
}
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under the terms of",
    "available under",
    "SPDX-License-Identifier:",
)
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "The text is",
    "Copyright 2020 the authors,",
)

# Excerpts from the standard licence notices.
_STANDARD_TEXTS = (
    (
        "AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    ("Apache", "Apache License Version 2.0, January 2004"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    (
        "GFDL",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    (
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    (
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Library General Public License as published by the Free Software Foundation",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "MPL",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    ("proprietary", "All rights reserved."),
    (
        "proprietary",
        "No part of this publication may be reproduced without written permission.",
    ),
    ("proprietary", "Unauthorized copying of this file is strictly prohibited."),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("public-domain", "This work is in the public domain."),
)

# Sentences that share vocabulary with notices but do not grant or reserve any rights.
_HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The MIT campus is open to the public.",
    "The Apache web server was upgraded to version 2.0 last week.",
    "His driving license was released by the police.",
    "The pharmacy is licensed under state law.",
    "The prisoner was released under the terms of the agreement.",
    "The general public is free to use the library.",
    "All seats are reserved and the rights of passengers are listed below.",
    "The GNU compiler is available for BSD systems.",
    "The report is available under the heading Documentation.",
    "The House of Commons praised the creative work.",
    "The Mozilla Foundation published version 3 of the program.",
    "This domain is not public, and the file may not be found.",
    "Permission to land is granted if the conditions are met.",
)


def notice_templates(spark: SparkSession) -> DataFrame:
    """Return the templates (`family`, `text`) used to confirm predictions."""
    return literal_rows(
        spark,
        [*_generate_short_notices(), *_STANDARD_TEXTS],
        "family string, text string",
    )


def generate_training_paragraphs(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate augmented notices, plus hard negatives and random words labelled as unknown."""
    rng = random.Random(seed)
    sentences = [*_STANDARD_TEXTS, *((UNKNOWN, text) for text in _HARD_NEGATIVES)]
    rows = [
        (family, f"{subject} {text}")
        for family, text in [*_generate_short_notices(), *sentences]
        for subject in _NOTICE_SUBJECTS
    ]
    for (family, text), _ in product(sentences, range(8)):
        words = text.split()
        dropped_indices = rng.sample(range(len(words)), len(words) // 6)
        remaining_words = [
            word for i, word in enumerate(words) if i not in dropped_indices
        ]
        rows.append(
            (family, " ".join([*remaining_words, rng.choice(_NOTICE_SUBJECTS)]))
        )
    words = sorted(
        {word for _, text in rows for word in text.replace("-", " ").split()}
    )
    rows += [(UNKNOWN, word) for word in words]
    rows += [
        (UNKNOWN, " a ".join(rng.sample(words, rng.randint(2, 6)))) for _ in range(300)
    ]
    return literal_rows(spark, rows, "family string, text string")


def _generate_short_notices() -> list[tuple[str, str]]:
    return [
        (family, f"{prefix} {alias}")
        for family, aliases in _LICENSE_ALIASES.items()
        for alias, prefix in product(aliases, _NOTICE_PREFIXES)
    ]
