"""Long texts in blocks that cut no word, so that the word lists of a task stay small."""

from __future__ import annotations

from collections.abc import Iterator
from typing import AnyStr

#: Characters or bytes of a block; a longer stretch without a blank forms a block of its own.
BLOCK = 1 << 20


def blocks(text: AnyStr, blank: AnyStr) -> Iterator[AnyStr]:
    """Cut ``text`` before some of its ``blank`` characters, at most BLOCK apart where possible."""
    at = 0
    while len(text) - at > BLOCK:
        end = text.rfind(blank, at + 1, at + BLOCK)
        if end < 0:
            end = text.find(blank, at + BLOCK)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]
