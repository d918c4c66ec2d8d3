"""The Snowball German stemmer (Porter, 2001), as a per-word helper.

It runs inside Arrow-batched UDFs on token arrays, memoised per worker, so each
distinct word is stemmed once per Python worker however often it occurs.
"""

from __future__ import annotations

from functools import lru_cache

_VOWELS = frozenset("aeiouyäöü")
# Letters that may precede a deletable "s" (step 1) and "st" (step 2).
_S_ENDING = frozenset("bdfghklmnrt")
_ST_ENDING = frozenset("bdfghklmnt")

_STEP1 = ("ern", "em", "er", "en", "es", "e", "s")
_STEP2 = ("est", "en", "er", "st")
_STEP3 = ("isch", "lich", "heit", "keit", "end", "ung", "ig", "ik")
_POSTLUDE = str.maketrans({"U": "u", "Y": "y", "ä": "a", "ö": "o", "ü": "u"})


def _longest_suffix(word: str, suffixes: tuple[str, ...]) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _region_start(word: str, start: int) -> int | None:
    """Index just past the first non-vowel that follows a vowel, from ``start``."""
    n = len(word)
    i = start
    while i < n and word[i] not in _VOWELS:
        i += 1
    if i >= n:
        return None
    i += 1
    while i < n and word[i] in _VOWELS:
        i += 1
    if i >= n:
        return None
    return i + 1


@lru_cache(maxsize=1 << 16)
def stem_german(word: str) -> str:
    """Stem one lower-case German word."""
    w = word.replace("ß", "ss")
    chars = list(w)
    for i in range(1, len(chars) - 1):
        if chars[i - 1] in _VOWELS and chars[i + 1] in _VOWELS:
            if chars[i] == "u":
                chars[i] = "U"
            elif chars[i] == "y":
                chars[i] = "Y"
    w = "".join(chars)

    n = len(w)
    p1 = p2 = n
    if n >= 3:
        r1 = _region_start(w, 0)
        if r1 is not None:
            r2 = _region_start(w, r1)
            p1 = max(r1, 3)
            if r2 is not None:
                p2 = r2

    s = _longest_suffix(w, _STEP1)
    if s is not None and len(w) - len(s) >= p1:
        if s in ("em", "ern", "er"):
            w = w[: -len(s)]
        elif s in ("e", "en", "es"):
            w = w[: -len(s)]
            if w.endswith("niss"):
                w = w[:-1]
        elif len(w) >= 2 and w[-2] in _S_ENDING:
            w = w[:-1]

    s = _longest_suffix(w, _STEP2)
    if s is not None and len(w) - len(s) >= p1:
        if s != "st":
            w = w[: -len(s)]
        elif len(w) >= 6 and w[-3] in _ST_ENDING:
            w = w[:-2]

    s = _longest_suffix(w, _STEP3)
    if s is not None and len(w) - len(s) >= p2:
        if s in ("end", "ung"):
            w = w[: -len(s)]
            if w.endswith("ig") and len(w) - 2 >= p2 and not w[:-2].endswith("e"):
                w = w[:-2]
        elif s in ("ig", "ik", "isch"):
            if not w[: -len(s)].endswith("e"):
                w = w[: -len(s)]
        elif s in ("lich", "heit"):
            w = w[: -len(s)]
            if (w.endswith("er") or w.endswith("en")) and len(w) - 2 >= p1:
                w = w[:-2]
        else:
            w = w[:-4]
            t = _longest_suffix(w, ("lich", "ig"))
            if t is not None and len(w) - len(t) >= p2:
                w = w[: -len(t)]

    return w.translate(_POSTLUDE)
