"""Normalise spellings used to evade filters, such as leetspeak ("1d10t") or Cyrillic homoglyphs."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
import regex

from ledewire.llm.arrays import join_rows
from ledewire.llm.texts import split_words

# Maps each Latin letter to the digits and lowercase Cyrillic and Greek letters substituted for it.
# "1" is used for both "i" and "l", so both letters normalise to "i".
HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "с",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһη",
    "i": "1lıіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пν",
    "o": "0оο",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "2ζ",
}
# Symbols that are replaced only in positions where a letter is plausible.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "i"}

_SYMBOL_TRANSLATION = str.maketrans(SYMBOL_TO_LETTER)
_INVISIBLE = regex.compile(r"\p{Cf}+")
_SYMBOL_AS_LETTER = regex.compile(
    r"(?<![@$!|])[@$!|]{1,2}(?=\p{L})|(?<=\p{L})\${1,2}(?!\$)"
)
_WORD_SEPARATOR = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")


def fold(texts: pa.Array) -> pa.Array:
    """Convert texts to normalised words, each followed by one space.

    Applies NFKC normalisation, removes invisible characters, lowercases and replaces homoglyphs.
    Remaining non-alphanumeric characters are treated as word separators. Accents are preserved
    because they distinguish words in many languages.
    """
    words = split_words(texts)
    lines = "".join(
        f"{word}\n" for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    lines = _INVISIBLE.sub("", unicodedata.normalize("NFKC", lines)).lower()
    # On non-ASCII text, repeated ``replace`` calls are many times faster than one ``translate``.
    for letter, homoglyphs in HOMOGLYPHS.items():
        for homoglyph in homoglyphs:
            lines = lines.replace(homoglyph, letter)
    lines = _SYMBOL_AS_LETTER.sub(
        lambda match: match[0].translate(_SYMBOL_TRANSLATION), lines
    )
    lines = _WORD_SEPARATOR.sub(" ", lines.replace("\n", " \n"))
    folded_vocabulary = pc.ascii_ltrim(pa.array(lines.split("\n"), pa.string()), " ")
    return join_rows(folded_vocabulary.take(words.codes), words.offsets)
