"""Line-first text cleaning and document quality rules.

Lines that are mostly symbols, navigation bars, menus with an entry per line, and
boilerplate phrases are removed.  A document is rejected when it is too short, repeats
itself, or loses too much of its text to the line rules.  Headings, list items, verse and program
code are short and end without a mark too, so that alone removes no line.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow_map import annotate

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
#: A menu has at least so many lines in a row, of so few words each.
MENU_LINES = 4
MENU_WORDS = 2
BOILERPLATE_LINE_WORDS = 30

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_MARKS = re.compile(r"[!#*$%&|<>{}\[\]=~^\\]")
#: A mark three times in a row; one alone may be a heading's.
_MARK_RUNS = re.compile(r"([!#*$%&|<>=~^])\1\1")
_LETTERS = re.compile(r"[^\W_]")
#: An entry of a menu: words of letters only.  In scripts without spaces a whole sentence may look like one word.
_ENTRY = re.compile(r"[^\W\d_]+( [^\W\d_]+)*")
_NO_SPACES = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: Marks that stand alone between link texts; inside words and around quotes they are ordinary.
_SEPARATORS = re.compile(r"\s+[|›»•·→]\s+")
LINK_WORDS = 4
_NAVIGATION = frozenset(
    "home menu search login logout register contact about next previous back top help sitemap share print "
    "inicio buscar contacto startseite suche kontakt impressum accueil recherche".split())
_BOILERPLATE = re.compile(
    r"all rights reserved|enable javascript|cookie (policy|settings|preferences|notice|consent)|"
    r"\b(we use|(site|page) uses|accept|accept all) cookies\b|"
    r"(^\W*|\b(our|(agree to|accept)( the)?) )(terms of (use|service)|privacy policy)\b|"
    r"\b(read|see)( the)? (terms of (use|service)|privacy policy)\W*$|^\W*(read|show|view|see|load) (more|all)\W*$|"
    r"^\W*(powered by|subscribe to)\b|\b(licen[sc]ed|released) under .*\b(licen[sc]e|creative commons|cc)\b",
    re.IGNORECASE)


def _separators(line: str) -> int:
    """Separators between two short link texts; a list item or quoted speech has none."""
    line = line.strip()
    if line[0] in "•·→" or "«" in line:
        return 0
    short = [0 < len(part.split()) <= LINK_WORDS for part in _SEPARATORS.split(line)]
    return sum(a and b for a, b in zip(short, short[1:]))


def failed_rule(line: str) -> str | None:
    """The rule that removes a line, or None where it stays; blank lines stay."""
    words = line.split()
    if not words:
        return None
    runs = len(_MARK_RUNS.findall(line))
    if (runs > 1 and 3 * runs > len(words)) or len(_MARKS.findall(line)) > len(_LETTERS.findall(line)):
        return "punctuation"
    separators = _separators(line)
    if (separators > 1 and 6 * separators > len(words)) or all(w.lower() in _NAVIGATION for w in words):
        return "navigation"
    if len(words) <= BOILERPLATE_LINE_WORDS and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def remaining_lines(lines: list[str]) -> list[str]:
    """The lines that pass, without menus: runs of short lines that are names and nothing else."""
    kept, run = [], []
    for line in [*lines, ""]:
        entry = line.strip()
        if _ENTRY.fullmatch(entry) and entry[0].isupper() and len(entry.split()) <= MENU_WORDS and not _NO_SPACES.search(entry):
            run.append(line)
            continue
        if len(run) < MENU_LINES:
            kept += run
        run = []
        kept.append(line)
    return [line for line in kept[:-1] if failed_rule(line) is None]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows that occur at least twice in the text, the first included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for start, found in enumerate(windows):
        if counts[found] > 1:
            covered += start + window - max(start, upto)
            upto = start + window
    return covered


def _judge(text: bytes, with_text: bool) -> tuple:
    words, decoded = text.split(), text.decode("utf-8", "replace")
    lines = decoded.split("\n")
    worded = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    stay = remaining_lines(lines)
    chars = sum(map(len, lines))
    lost = chars - sum(map(len, stay))
    n_spaces = len(text) - len(text.translate(None, _SPACES))
    result = (len(words), len(decoded) - n_spaces, len(text) - len(text.translate(None, SYMBOLS)),
              len(worded) - len(set(worded)), n_repeat, base_failed, len(lines) - len(stay), lost,
              not base_failed and 100 * lost <= MAX_LOST_PERCENT * chars)
    return (*result, "\n".join(stay)) if with_text else result


def judge_quality(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                  with_text: bool = True) -> DataFrame:
    """``docs`` with quality measures, the verdict ``kept`` and the cleaned text.

    Added columns: ``n_words`` (split at ASCII white space), ``word_chars``,
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in repeated three-word
    windows), ``base_failed`` (under 50 words, or over half of them repeated),
    ``n_removed_lines``, ``lost_chars``, ``kept`` and, unless ``with_text`` is
    false, ``clean_text``.  Null texts count as empty and fail.
    """
    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, n_removed_lines long, lost_chars long, kept boolean")
    return annotate(docs, text_col, fields + (", clean_text string" if with_text else ""),
                    lambda: lambda text: _judge(text, with_text), keep=keep)


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed; columns as in ``docs``.

    A column ``n_chars`` is brought up to date with the text.
    """
    whole = F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc")
    judged = judge_quality(docs.select(whole, F.col(text_col).alias("text")), keep=["doc"]).filter("kept")
    return replace_text(judged, docs.columns, text_col, "clean_text")


def replace_text(rows: DataFrame, columns: list[str], text_col: str, new_text: str) -> DataFrame:
    """The fields of the struct column ``doc`` with another text and its length in ``n_chars``."""
    new = {text_col: F.col(new_text), "n_chars": F.length(new_text)}
    types = {f.name: f.dataType for f in rows.schema["doc"].dataType}
    return rows.select(*[new[c].cast(types[c]).alias(c) if c in new else F.col(f"doc.`{c}`") for c in columns])
