"""Default text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text that assigns ``label`` when the matched fraction reaches ``min_similarity``.

    ``base`` marks the few generic phrases whose occurrences are counted in the report.
    """

    label: str
    text: str
    min_similarity: float = 1.0
    base: bool = False


# Generic phrases that indicate a license family.
_BASE_PHRASES = {
    "cc-by": "CC BY",
    "gpl": "General Public License",
    "reserved": "All rights reserved",
}

# Common license names and identifiers. These must match word for word.
_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Identifier: Apache-2.0",
    ],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2.0": ["GNU General Public License, version 2", "GPL-2.0"],
    "gpl-3.0": ["GNU General Public License, version 3", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "mit": ["MIT License", "License-Identifier: MIT"],
    "mpl-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
        "MPL-2.0",
    ],
}

# Opening text of standard license notices. These are fuzzy-matched to tolerate minor edits.
_NOTICES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *(Template(label, text, base=True) for label, text in _BASE_PHRASES.items()),
    *(Template(label, text) for label, names in _NAMES.items() for text in names),
    *(Template(label, text, min_similarity=0.7) for label, text in _NOTICES.items()),
)
