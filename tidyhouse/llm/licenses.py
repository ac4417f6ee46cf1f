"""Find licence notices and identifier tags in texts and judge how freely each text may be reused.

One Aho-Corasick pass over a text's words finds every notice phrase. Where an identifier tag stands, a
shunting-yard parser reads the and/or/with expression after it.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import alphanumeric_words, read_table

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notice phrases, as words, with their labels.
NOTICE_PHRASES = {
    "apache license": "apache", "apache license version 2 0": "apache-2.0", "mit license": "mit", "bsd license": "bsd",
    "mozilla public license": "mpl", "lesser general public license": "lgpl", "affero general public license": "agpl",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0": "cc0", "public domain": "public-domain",
    "general public license version 2": "gpl-2.0", "general public license version 3": "gpl-3.0",
}
TAG = "spdx license identifier"
#: How freely a text may be reused, by the start of its label; the longest start that fits counts.
REUSE = {"cc0": 1.0, "public-domain": 1.0, "mit": 0.95, "bsd": 0.95, "isc": 0.95, "apache": 0.9, "cc-by": 0.9, "mpl": 0.7,
         "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0}
UNKNOWN = 0.5
_EXPRESSION = re.compile(r"(?i)spdx-license-identifier[^\S\n]*:[^\S\n]*([^\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def reuse(label: str) -> float:
    return REUSE[max(fits, key=len)] if (fits := [x for x in REUSE if label.startswith(x)]) else UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and reuse score of a licence expression; null if it is malformed.

    ``or`` leaves the choice and takes the freer side, ``and`` the stricter one; ``with`` names an
    exception, which lifts a licence half of the way to the next freer use. Reading stops where the
    expression ends: at a second licence without an operator, or a bracket that was never opened.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> bool:
        operator = operators.pop()
        if operator == "(" or len(values) < 2:
            return False
        right, left = values.pop(), values.pop()
        values.append({"or": max, "and": min, "with": lambda a, b: (a + min(1.0, a + 0.2)) / 2}[operator](left, right))
        return True

    wants_licence = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word == "(" and wants_licence:
            operators.append(word)
        elif word == ")" and not wants_licence and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in _BINDS and not wants_licence:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[word]:
                apply()
            operators.append(word)
            wants_licence = True
        elif wants_licence and word not in {*_BINDS, ")"}:
            if not (operators and operators[-1] == "with"):
                labels.add(word)
            values.append(reuse(word))
            wants_licence = False
        else:
            break
    while operators:
        if not apply():
            return None
    return (labels, values[0]) if len(values) == 1 and not wants_licence else None


class LicenceScanner:
    """Scans one text at a time; ``base`` phrases have their places counted."""

    def __init__(self, base: dict[str, str], notices: dict[str, str]):
        self.automaton = ahocorasick.Automaton()
        for phrase in {*base, *notices, TAG}:
            self.automaton.add_word(f" {phrase} ", (phrase, base.get(phrase), notices.get(phrase)))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple:
        """(words, base places, first and last of them, base labels, all labels, reuse score)."""
        words = alphanumeric_words(text)
        joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
        places, base, labels, tagged = [], set(), set(), False
        for end, (phrase, of_base, of_notice) in self.automaton.iter(joined):
            if of_base:
                places.append(end - len(phrase))
                base.add(of_base)
            labels.update(x for x in (of_base, of_notice) if x)
            tagged |= phrase == TAG
        scores = [reuse(x) for x in labels]
        if tagged:
            for expression in _EXPRESSION.findall(text):
                if found := evaluate(expression):
                    labels |= found[0]
                    scores.append(found[1])
        word_at = lambda place: joined.count(" ", 0, place) - 1
        return (len(words), len(places), word_at(min(places)) if places else None, word_at(max(places)) if places else None,
                ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=UNKNOWN))


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  base: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """``id_column``, n_words, n_base, first_word, last_word, base_labels, labels and score for every row.

    Phrases are given as lower-case words joined by one space. The score runs from 0 (all rights reserved)
    to 1 (free for any use); the strictest notice of a text counts, and a text without a notice has 0.5.
    Null and empty texts have no words and no labels.
    """
    scanner_of = (BASE_PHRASES if base is None else base, NOTICE_PHRASES if notices is None else notices)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = LicenceScanner(*scanner_of)
        rows = [scanner.scan(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return documents.select(F.col(id_column), scan(F.col(text_column)).alias("found")).select(id_column, "found.*")


def licences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, base_dir, "documents"))
