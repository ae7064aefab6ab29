"""Column expressions for the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def swap(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of the characters replaced; much faster than ``translate`` on long texts."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and 0x09-0x0D."""
    return F.array_remove(F.split(swap(text, BLANKS[1:], " "), " "), "")
