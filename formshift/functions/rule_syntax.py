"""Reading the small texts that mapping rules are written in.

Lists join names or values with ``|`` (any) or ``&`` (all). Calls such as
``grep("a or b", COL)``, ``paste(M, "/", D)`` or ``MAX(A, B)`` name columns bare
and put literal text in double quotes.
"""

from __future__ import annotations

import re
from typing import NamedTuple

ANY, ALL = "|", "&"


class Listing(NamedTuple):
    items: list[str]
    joiner: str | None


class Argument(NamedTuple):
    text: str
    quoted: bool


def read_list(text: str) -> Listing:
    """The items of a list without surrounding space; a single value has no joiner.
    A text with both joiners is a list of ``|``."""
    joiner = next((j for j in (ANY, ALL) if j in text), None)
    return Listing([item.strip() for item in (text.split(joiner) if joiner else [text])], joiner)


def read_call(text: str, function: str) -> list[Argument] | None:
    """The arguments of the first call of ``function`` in the text, or None if
    there is no such call or it isn't closed."""
    _, called, rest = text.partition(function + "(")
    if not called:
        return None
    arguments = []
    for quoted, bare, end in re.findall(r'"([^"]*)"|([^",()]+)|(\))', rest):
        if end:
            return arguments
        if bare.strip():
            arguments.append(Argument(bare.strip(), False))
        elif not bare:
            arguments.append(Argument(quoted, True))
    return None


def called_columns(text: str, function: str) -> list[str]:
    """The column names, in lower case, that a call of ``function`` mentions."""
    return [a.text.lower() for a in read_call(text, function) or () if not a.quoted]


def search_terms(key: str) -> list[str]:
    """The alternatives, in lower case, that a ``grep`` key looks for."""
    literal = next((a.text for a in read_call(key, "grep") or () if a.quoted), "")
    return [term for term in literal.lower().split(" or ") if term]


def form_of(name: str) -> str | None:
    """The form code at the end of a column name such as ``visitday__b1``. Forms
    combined with D2, such as ``a5d2``, count as ``d2``."""
    stem, _, code = name.lower().rpartition("_")
    if not stem or code[:1] not in ("a", "b", "c", "d"):
        return None
    if code.endswith("d2"):
        return "d2"
    return code if not code[1:] or code[1:].isdigit() else None
