"""Plain Python versions of what the operators compute, row by row and pair by pair."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return WORD.findall(lower(text))


def shingle_set(text: str | None, k: int) -> set[tuple[str, ...]]:
    own = TOKEN.findall(lower(text))
    return {tuple(own[i:i + k]) for i in range(max(1, len(own) - k + 1))} if own else set()


def components(rows: list[tuple[int, str | None]], k: int, percent: int) -> dict[int, int]:
    """Smallest reachable id of every row, comparing all pairs."""
    sets = [shingle_set(text, k) for _, text in rows]
    label = {key: key for key, _ in rows}

    def top(key: int) -> int:
        while label[key] != key:
            key = label[key]
        return key

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                x, y = top(rows[i][0]), top(rows[j][0])
                label[max(x, y)] = min(x, y)
    return {key: top(key) for key, _ in rows}


def contamination(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    """Number of words, of words in shared windows, and the items found."""
    own = words(text)
    hit, found = set(), set()
    for key, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(key))
    return len(own), len(hit), sorted(found)
