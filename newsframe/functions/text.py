"""Column expressions for words, terms and keys.

Two cleaners exist because the two topic models were trained on different text:
``naive_bayes_terms`` keeps digits and non-ASCII letters and deletes punctuation
inside a word, while ``letter_words`` keeps only ASCII letters and treats
everything else as a word break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsframe.functions.markup import HTML_ENTITIES, decode_entities, strip_tags

# The classic English stop list of 127 words, in its usual order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now",
)

# Number of hash buckets of the topic models' term counts.
NUM_FEATURES = 50000

# Characters that always separate tokens (and are dropped): ASCII symbols and
# the typographic quotes.
_SEPARATORS = r"""[;:?!@#$%&()\[\]{}<>"“”‘’]"""
# A comma separates unless it sits between two digits.
_COMMA = r"(?<![0-9]),|,(?![0-9])"
# Contractions split off the end of a piece, possibly before a final period.
_CLITIC = r"(?i)(?<=\S)(n't|'s|'re|'ve|'ll|'d|'m)(?=\.?(?:\s|$))"
_FINAL_PERIOD = r"(?<=\S)\.(?=\s|$)"


def naive_bayes_terms(text: Column) -> Column:
    """Terms for the Naive Bayes path: word-split, lower-cased, ASCII punctuation
    deleted inside tokens, empty tokens dropped. NULL text gives an empty array."""
    t = F.coalesce(text, F.lit(""))
    t = F.regexp_replace(t, _SEPARATORS, " ")
    t = F.regexp_replace(t, _COMMA, " ")
    t = F.regexp_replace(t, _FINAL_PERIOD, " .")
    t = F.regexp_replace(t, _CLITIC, " $1")
    tokens = F.transform(
        F.regexp_extract_all(F.lower(t), F.lit(r"(\S+)"), 1),
        lambda w: F.regexp_replace(w, r"\p{Punct}", ""),
    )
    return F.filter(tokens, lambda w: w != "")


def letter_words(text: Column) -> Column:
    """Words for the forest path: markup removed and entities decoded, every
    non-ASCII-letter turned into a break, lower-cased. NULL stays NULL."""
    plain = decode_entities(strip_tags(text), HTML_ENTITIES)
    return F.transform(F.regexp_extract_all(plain, F.lit(r"([A-Za-z]+)"), 1), F.lower)


def drop_stop_words(terms: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Remove stop words from an array, keeping order and repeats of the rest."""
    words = list(stop_words)
    return F.filter(terms, lambda w: ~w.isin(words))


def term_bucket(term: Column, num_features: int = NUM_FEATURES) -> Column:
    """Hash bucket of a term: the first 8 hex digits of its MD5 as an unsigned
    integer, modulo the number of features."""
    return F.pmod(F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("long"), F.lit(num_features)).cast("int")


def link_key(link: Column) -> Column:
    """Portable 64-bit key of an exact string: its MD5's first 15 hex digits as a
    non-negative integer."""
    return F.conv(F.substring(F.md5(link), 1, 15), 16, 10).cast("long")


def title_key(name: Column) -> Column:
    """Encyclopedia title normalisation: underscores become spaces and the first
    character is upper-cased; nothing else changes."""
    spaced = F.translate(name, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substr(spaced, F.lit(2)))
