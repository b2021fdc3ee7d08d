"""Splitting text into the pieces that byte-level BPE merges within.

The vocabularies of this family never merge across the matches of ``PATTERN``. Most text
separates words by single spaces, and there every match boundary before a space is known
without running the pattern: callers can look up whole space-separated chunks in a cache
and run the pattern on unseen chunks only.
"""

from __future__ import annotations

import re

import regex

PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

pieces = regex.compile(PATTERN).findall

_SPACE_INSIDE_A_RUN = re.compile(r"\s (?!\S)")


def space_chunks(text: str) -> list[str] | None:
    """The text cut before every space, without those spaces; None where that is unsafe.

    Chunk 0 stands as it is; every later chunk ``c`` stands for ``" " + c``. A cut before
    a space is a piece boundary unless the space lies inside a run of white space that
    the pattern matches as one piece; such texts give None and need the pattern itself.
    """
    if _SPACE_INSIDE_A_RUN.search(text):
        return None
    return text.split(" ")
