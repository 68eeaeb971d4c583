"""Licence texts and notices that the licence scan recognises, by SPDX identifier.

Long licences are files in the folder ``licenses``, named by their identifiers.
"""

from __future__ import annotations

import re
from importlib.resources import files

_AS_IS = """IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. {_AS_IS}"""

ISC = """ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""


def renderings(text: str) -> list[str]:
    """A licence as it is commonly given: with and without its title, numbers of items, appendix, and old addresses."""
    texts = [text, text.partition("END OF TERMS AND CONDITIONS")[0], text.partition("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS"]
    texts += [t.strip().partition("\n\n")[2] for t in texts if re.match(r"\s*(MIT|ISC|BSD)\b", t)]
    texts += [re.sub(r"(?m)^\s*[0-9]\. ", "* ", t) for t in texts if "Redistribution and use" in t]
    texts += [t.replace("https://", "http://") for t in texts]
    return sorted(set(texts))


def whole_licenses() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of all whole licences, in each of their renderings."""
    texts = [("MIT", MIT), ("ISC", ISC)]
    for file in files("formweave.llm").joinpath("licenses").iterdir():
        texts.append((file.name.removesuffix(".txt"), file.read_text("utf-8")))
    return [(name, rendering) for name, text in sorted(texts) for rendering in renderings(text)]


#: (SPDX identifier, text), whole licences and the one-line notices that name them.
KNOWN = [
    *whole_licenses(),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]
