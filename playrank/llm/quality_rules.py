"""Line-first cleaning: judge every line, drop the bad ones, then reject what lost too much.

A line goes when it breaks one of three rules: punctuation (mostly signs, many words that carry
symbols, or capitals with exclamation marks), navigation (short entries between separators) or boilerplate (mostly phrases of licence,
cookie and similar notices).  A document is rejected when its base counts fail (fewer than 50 words, or more than half
of its words in repeated three-word windows) or when less than ``KEPT_SHARE`` of its text is left.

Null and empty texts have no words and are rejected; their cleaned text is null or empty.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
KEPT_SHARE = 0.5
#: Doubled marks; a word that carries one counts against its line.
MARKS = ("##", "**", "$$", "%%", "&&", "||", "<<", ">>", "==", "~~", "!!", "??")
MARKED_WORD = re.compile("|".join(f"{re.escape(m)}+" for m in MARKS))
#: Signs that sentences don't need.
SYMBOL = re.compile(r"[#$%&*+<=>@\\^`|~\u00a4\u00a6\u00a7\u00ac\u2020-\u2022\u2190-\u2bff]")
NOT_PLAIN = bytes(b for b in range(128) if not chr(b).isalnum())
#: Signs that also part the entries of a menu without spaces around them.
TIGHT_SEPARATORS = "|>\u203a\u2022\u2192\u00a6"
FREE_SIGN = re.compile(r"(?<!\S)[^\w\s]{1,3}(?!\S)")
#: Free-standing signs that part no entries: some languages put spaces around their marks and quotes.
SENTENCE_SIGNS = re.compile("[.,;!?\u2026'\"()\\[\\]\u00ab\u00bb\u2018-\u201f]+|:")
#: Free-standing signs that sentences and sums hold too, so that a menu needs one more of them.
DASHES = set("-+=&*\u2013\u2014")
#: Phrases of notices that pages repeat, in lower case; of two that start alike the longer comes first.
BOILERPLATE = (
    "this work is licensed under", "creative commons", "permission is hereby granted, free of charge, to any person obtaining a copy",
    "to deal in the software without restriction", "subject to the following conditions",
    "the above copyright notice and this permission notice shall be included", 'the software is provided "as is", without warranty of any kind',
    "all rights reserved", "licensed under", "license, version", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "uses cookies", "enable javascript", "subscribe to our", "sign up for our newsletter",
    "permission is hereby granted", "without warranty of any kind")
NOTICE = re.compile("|".join(map(re.escape, BOILERPLATE)))
#: A line is boilerplate when notice phrases make up this share of its words.
NOTICE_SHARE = 0.2

REPORT = ("struct<n_words:bigint, word_chars:bigint, n_symbols:bigint, n_dup_lines:bigint, n_repeat_words:bigint, "
          "base_failed:boolean, kept:boolean, cleaned:string>")


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def is_noise(line: str, words: list[str]) -> bool:
    """Whether a line is mostly signs, symbols stuck to words, or shouting."""
    if any(mark in line for mark in MARKS) and 5 * len(MARKED_WORD.findall(line)) > len(words):
        return True
    if SYMBOL.search(line):
        # Amounts such as $5 and 10% are no noise.
        if 2 * sum(1 for w in words if SYMBOL.search(w) and not any(map(str.isdigit, w))) > len(words):
            return True
    size = sum(map(len, words))
    # Most lines have enough plain letters; only the others need a look at every character.
    if 3 * len(line.encode("ascii", "ignore").translate(None, NOT_PLAIN)) < size and 3 * sum(map(str.isalnum, line)) < size:
        return True
    if len(words) > 1 and ("!" in line or "\uff01" in line):
        capitals, small = sum(map(str.isupper, line)), sum(map(str.islower, line))
        return capitals > 3 and capitals > 2 * small
    return False


def is_menu(line: str, words: list[str]) -> bool:
    """Whether a line is a row of entries of at most three words on average between equal separators."""
    free = Counter(sign for sign in FREE_SIGN.findall(line) if not SENTENCE_SIGNS.fullmatch(sign))
    entries = len(words) - free.total()
    if any(n >= 2 + (sign in DASHES) and 3 * n >= entries > 0 for sign, n in free.items()):
        return True
    return any(n >= 2 and 3 * n >= entries > 0 for n in map(line.count, TIGHT_SEPARATORS))


def broken_rule(line: str, words: list[str]) -> str | None:
    """The rule that this line of words breaks, or None."""
    if is_noise(line, words):
        return "punctuation"
    if is_menu(line, words):
        return "navigation"
    lowered = line.lower()
    if any(phrase in lowered for phrase in BOILERPLATE):
        noted = sum(phrase.count(" ") + 1 for phrase in NOTICE.findall(lowered))
        return "boilerplate" if noted >= NOTICE_SHARE * len(words) else None
    return None


def judge(text: str | None) -> tuple:
    """The counts, verdicts and cleaned text of one document, in the order of ``REPORT``."""
    whole = text or ""
    words, seen, duplicates, lines = [], set(), 0, []
    for line in whole.split("\n"):
        own = WORD.findall(line)
        if own:
            duplicates += line in seen
            seen.add(line)
            words += own
        if not own or broken_rule(line, own) is None:
            lines.append(line)
    cleaned = "\n".join(lines)
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(map(whole.count, SYMBOLS)), duplicates, repeats, failed,
            not failed and len(cleaned) >= KEPT_SHARE * len(whole), cleaned if text is not None else None)


def clean_lines(text: Column) -> Column:
    """A struct of the base counts of ``text``, ``base_failed``, ``kept`` and the ``cleaned`` text."""

    @arrow_udf(REPORT)
    def report(texts: pa.Array) -> pa.Array:
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cleaned"]
        columns = zip(*(judge(t.as_py()) for t in texts)) if len(texts) else [[]] * 8
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return report(text)
