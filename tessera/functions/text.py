"""Tokenizer as built-in column expressions (JVM-side, no Python per row).

Order of the steps, each a plain Spark SQL function:

1. delete ASCII punctuation and the bullet (deleted, not replaced: wor-ld -> world)
2. split at runs of Unicode white space, drop empty pieces
3. lower-case each piece
4. drop pieces holding a digit (any decimal digit, superscript or subscript
   digit) or a CJK ideograph U+4E00..U+9FFF
5. terms: maximal runs of two or more word characters (Unicode letters,
   Unicode numbers, underscore) inside each remaining token

Steps 2-4 run on the whole text, not piece by piece: lower-casing the text
lower-cases every piece, and one regular expression takes the pieces out and
passes over those holding a digit or ideograph.  Terms are
taken from the tokens joined by single blanks, which no word run can cross.
So every step is a codegen-compiled expression and no lambda is evaluated per
token.

The character classes are written with explicit code points so that Java's regex
engine and RE2 read them the same way (Java's ``\\w`` and ``\\s`` are ASCII-only).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 printable ASCII punctuation characters (!"#$%&'()*+,-./ :;<=>?@ [\]^_` {|}~)
# and the bullet U+2022.
PUNCTUATION = "[!-/:-@\\[-`{-~\\x{2022}]"

# Unicode white space: ASCII blanks and controls, file/group/record/unit
# separators, NEL, no-break space, Ogham space, the U+2000 spaces, line and
# paragraph separators, narrow no-break space, math space, ideographic space.
WHITESPACE = ("[\\t\\n\\x{0B}\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}"
              "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+")

# Decimal digits, superscript digits (U+00B2, U+00B3, U+00B9, U+2070..U+2079),
# subscript digits (U+2080..U+2089) and CJK unified ideographs U+4E00..U+9FFF.
DIGIT_OR_CJK = ("[\\p{Nd}\\x{B2}\\x{B3}\\x{B9}\\x{2070}-\\x{2079}"
                "\\x{2080}-\\x{2089}\\x{4E00}-\\x{9FFF}]")

# A piece (maximal run of non-blank characters) as group 1, which is left out for a piece holding a
# digit or a CJK ideograph.  Every character is read once: possessive runs give nothing back, and
# ASCII letters, which most are, come first as the cheapest test.
PIECE = ("([a-z[^" + WHITESPACE[1:-2] + DIGIT_OR_CJK[1:-1] + "]]++)(?!" + DIGIT_OR_CJK + ")"
         "|[a-z[^" + WHITESPACE[1:-2] + "]]++")

# A term: two or more letters, numbers or underscores.
WORD_RUN = "[\\p{L}\\p{N}_]{2,}"


def strip_punct(text: Column | str) -> Column:
    """Text with ASCII punctuation and bullets deleted."""
    return F.regexp_replace(_col(text), PUNCTUATION, "")


def tokens(text: Column | str) -> Column:
    """Ordered token array of a text (empty array for an empty text)."""
    return F.array_remove(F.regexp_extract_all(F.lower(strip_punct(text)), F.lit(PIECE), 1), "")


def terms(token_array: Column | str) -> Column:
    """Ordered terms (runs of >= 2 word characters) taken from a token array."""
    return F.regexp_extract_all(F.array_join(_col(token_array), " "), F.lit(WORD_RUN), 0)


def joined(token_array: Column | str) -> Column:
    """Tokens joined by single blanks."""
    return F.array_join(_col(token_array), " ")


def is_blank(text: Column | str) -> Column:
    """True when a string holds only white space (or nothing)."""
    return F.regexp_replace(_col(text), WHITESPACE, "") == ""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
