"""The Porter (1980) suffix-stripping stemmer, steps 1a to 5b, as in the paper.

This is a per-word helper. Jobs stem each document's term array in place
through an Arrow-batched UDF that stems each distinct word of its batch, so
a word is stemmed about once per batch and no shuffle by term is needed (a
shuffle by term would send every occurrence of a very common word to one
task). The vocabulary report stems the distinct terms once.

The module imports nothing but Arrow, so it is shipped to Python workers by value and
executors need no installed copy of the package.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

_VOWELS = frozenset("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        cons = _is_consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _is_consonant(stem, len(stem) - 1)


def _cvc(stem: str) -> bool:
    n = len(stem)
    return (
        n >= 3
        and _is_consonant(stem, n - 3)
        and not _is_consonant(stem, n - 2)
        and _is_consonant(stem, n - 1)
        and stem[-1] not in "wxy"
    )


def _longest(word: str, rules):
    """The rule with the longest suffix that the word ends with, or None."""
    best = None
    for suffix, replacement, condition in rules:
        if word.endswith(suffix) and (best is None or len(suffix) > len(best[0])):
            best = (suffix, replacement, condition)
    return best


def _apply(word: str, rules) -> str:
    rule = _longest(word, rules)
    if rule is None:
        return word
    suffix, replacement, condition = rule
    stem = word[: len(word) - len(suffix)]
    return stem + replacement if condition(stem) else word


def _m_gt0(stem):
    return _measure(stem) > 0


def _m_gt1(stem):
    return _measure(stem) > 1


def _ion(stem):
    return _measure(stem) > 1 and stem[-1:] in ("s", "t")


def _always(stem):
    return True


_STEP1A = [("sses", "ss", _always), ("ies", "i", _always), ("ss", "ss", _always), ("s", "", _always)]

_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]

_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]

_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _step1b(word: str) -> str:
    if word.endswith("eed"):
        stem = word[:-3]
        return stem + "ee" if _measure(stem) > 0 else word
    for suffix in ("ed", "ing"):
        if word.endswith(suffix):
            stem = word[: -len(suffix)]
            if not _has_vowel(stem):
                return word
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _cvc(stem):
                return stem + "e"
            return stem
    return word


def _step5(word: str) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            word = stem
    if word.endswith("ll") and _measure(word) > 1:
        word = word[:-1]
    return word


def porter_stem(word: str) -> str:
    """Stem one lower-case word; words of one or two characters are unchanged."""
    if word is None or len(word) <= 2:
        return word
    w = _apply(word, _STEP1A)
    w = _step1b(w)
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    w = _apply(w, [(s, r, _m_gt0) for s, r in _STEP2])
    w = _apply(w, [(s, r, _m_gt0) for s, r in _STEP3])
    w = _apply(w, [(s, "", _ion if s == "ion" else _m_gt1) for s in _STEP4])
    return _step5(w)


def stem_series(words):
    """Stem a pandas Series of words, each distinct word of the batch once
    (NULL stays NULL)."""
    stems = {w: porter_stem(w) for w in words.dropna().unique()}
    return words.map(stems.get)


def stem_lists(lists: pa.Array) -> pa.Array:
    """Stem every word of each list in an Arrow array of word lists, keeping order; a
    NULL list stays NULL. The words stay in Arrow's buffers: only the distinct ones of
    the batch become Python strings, and each is stemmed once."""
    words = lists.flatten().dictionary_encode()
    stems = pa.array([porter_stem(word) for word in words.dictionary.to_pylist()], pa.string())
    sizes = pc.fill_null(pc.list_value_length(lists), 0)
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(sizes).cast(pa.int32())])
    return pa.ListArray.from_arrays(offsets, stems.take(words.indices), mask=lists.is_null())
