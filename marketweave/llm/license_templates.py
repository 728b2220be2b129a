"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license label, its reference text and the minimum fraction of words that must match."""

    label: str
    text: str
    min_score: float = 1.0


# Names of the three most common licenses.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other names, abbreviations and SPDX tags. Like the base phrases, these must match word for word.
OTHER_PHRASES = (
    Template("agpl", "Affero General Public License"),
    Template("apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("epl", "Eclipse Public License"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

# The standard grant or notice for each license, as published by the license steward.
_NOTICE_TEXTS = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either
        in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means.""",
}

# Names, versions and numbering vary between notices, so only 80% of the words need to match.
NOTICES = tuple(
    Template(label, text, min_score=0.8) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
