"""Text templates for detecting common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text. Matching a fraction of at least ``min_coverage`` assigns its ``label``."""

    label: str
    text: str
    min_coverage: float = 1.0


# Phrases that name a licence. These require a full, contiguous match.
BASE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)
OTHER_PHRASES = (
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    Template("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License, version 2"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Grant clauses taken from the published licence texts and standard file headers.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version {} of the License,
    or (at your option) any later version."""
_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd-2-clause": _BSD,
    "bsd-3-clause": f"{_BSD} {_BSD_THIRD_CLAUSE}",
    "gpl-2": _GNU.format("General", "2"),
    "gpl-3": _GNU.format("General", "3"),
    "lgpl": _GNU.format("Lesser General", "3"),
    "agpl": _GNU.format("Affero General", "3"),
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}
NOTICES = tuple(Template(label, text, 0.6) for label, text in _NOTICES.items())

STANDARD_TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
