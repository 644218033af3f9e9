"""Reading text files part by part, so that memory does not grow with a text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import TextIO

PART = 1 << 20


def parts(file: TextIO) -> Iterator[str]:
    """The whole text in parts."""
    file.seek(0)
    return iter(lambda: file.read(PART), "")


def _after(file: TextIO, mark: str) -> Iterator[str] | None:
    """What follows the first ``mark``, in parts; None without the mark."""
    rest, before = parts(file), ""
    for part in rest:
        before, found, behind = (before + part).partition(mark)
        if found:
            return chain([behind], rest)
        before = before[-len(mark):]
    return None


def holds(file: TextIO, mark: str) -> bool:
    return _after(file, mark) is not None


def line_after(file: TextIO, mark: str) -> Iterator[str]:
    """The rest of the line behind the first ``mark``, in parts; the first line without the mark."""
    for part in _after(file, mark) or parts(file):
        line, ended, _ = part.partition("\n")
        yield line
        if ended:
            return


def first_words(text: Iterable[str], n: int) -> list[str]:
    """The first ``n`` words of a text in parts."""
    read = ""
    for part in text:
        read += part
        if len(read.split(maxsplit=n + 1)) > n:
            break
    return read.split()[:n]


def count_words(text: Iterable[str]) -> int:
    """The number of words of a text in parts; a word may reach over several."""
    n, within = 0, False
    for part in text:
        if part:
            n += len(part.split()) - (within and not part[0].isspace())
            within = not part[-1].isspace()
    return n
