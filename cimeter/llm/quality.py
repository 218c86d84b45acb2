"""Quality rules for web text: repetition rules and divergence from ordinary language.

Beside two fixed rules (too few words, too many words in repeated passages) a
document is compared with its language as the whole corpus shows it: once by
classes of characters, once by how often the language's most common words
occur.  The Jensen-Shannon distance of either histogram beyond its limit
rejects the document: symbol noise, shouting and lists of words without a
sentence between them lie far from every ordinary text.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most common function words of each language that has a reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "as", "with", "be", "by"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "ein"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
}
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Shorter texts say too little about their distribution to be judged by it.
MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 50
MAX_CHAR_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.33

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
CHAR_CLASSES = ["lower", "upper", "digit", "space", "sentence mark", "other mark", "beyond Latin"]


def _char_class_table() -> np.ndarray:
    """The class of every code point below 0x250, the last being everything above."""
    def of(c: str) -> int:
        return (0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace()
                else 4 if c in ".,;:!?'\"()-" else 5)
    return np.array([of(chr(i)) for i in range(0x250)] + [6], np.uint8)


_CLASS_OF = _char_class_table()
# How a common word may stand in a text, as UTF-8.
_WRITTEN = {lang: [[form.encode() for start in dict.fromkeys((word, word.capitalize()))
                    for form in (start, start + ".", start + ",")] for word in common]
            for lang, common in COMMON_WORDS.items()}


def char_histogram(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.bincount(_CLASS_OF[np.minimum(points, 0x250)], minlength=len(CHAR_CLASSES))


def word_histogram(counts: Counter, lang: str) -> list[int]:
    """Counts of the language's common words, and of all other words in the last place."""
    found = [sum(counts[form] for form in forms) for forms in _WRITTEN[lang]]
    return [*found, counts.total() - sum(found)]


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (base 2, 0 to 1) of histograms along the last axis; 0 where one is empty."""
    p_sum, q_sum = p.sum(axis=-1, keepdims=True), q.sum(axis=-1, keepdims=True)
    p, q = p / np.maximum(p_sum, 1), q / np.maximum(q_sum, 1)
    m = np.maximum((p + q) / 2, 1e-300)
    kl = sum((x * np.log2(np.where(x > 0, x / m, 1))).sum(axis=-1) for x in (p, q))
    return np.where((p_sum > 0) & (q_sum > 0), np.sqrt(np.maximum(kl / 2, 0))[..., None], 0)[..., 0]


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Character-class and common-word histograms of each language, summed over all its documents.

    Only languages of ``COMMON_WORDS`` have one, so the result is small whatever the corpus holds.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: [0, 0] for lang in COMMON_WORDS}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                sums[lang][0] += char_histogram(text)
                sums[lang][1] += np.array(word_histogram(Counter(text.encode().split()), lang))
        yield pd.DataFrame([(lang, kind, i, int(n)) for lang, both in sums.items() for kind in (0, 1)
                            for i, n in enumerate(np.atleast_1d(both[kind]))], columns=["lang", "kind", "bin", "n"])

    counted = (documents.select("lang", "text").filter(F.col("text").isNotNull() & F.col("lang").isin(*COMMON_WORDS))
               .mapInPandas(run, "lang string, kind int, bin int, n long")
               .groupBy("lang", "kind", "bin").agg(F.sum("n").alias("n")).collect())
    sizes = [len(CHAR_CLASSES), *[0]]
    references = {}
    for lang, common in COMMON_WORDS.items():
        sizes[1] = len(common) + 1
        both = [np.zeros(size, np.int64) for size in sizes]
        for row in counted:
            if row["lang"] == lang:
                both[row["kind"]][row["bin"]] += row["n"]
        references[lang] = tuple(both)
    return references


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a five-word window that occurs at least twice, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    rolled = hashes[:n].copy()
    for k in range(1, WINDOW):
        rolled *= 0x5DEECE66D
        rolled += hashes[k:k + n]
    rolled.sort()
    if not (rolled[1:] == rolled[:-1]).any():  # equal windows have equal hashes
        return 0
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, n)
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k:k + n] |= again
    return int(covered.sum())


def measure(texts: list[str], langs: list[str | None], references: dict) -> pd.DataFrame:
    """The columns of ``MEASURES`` for some texts."""
    rows, chars = [], np.zeros((len(texts), len(CHAR_CLASSES)))
    words_of = {lang: np.zeros((len(texts), len(COMMON_WORDS[lang]) + 1)) for lang in references}
    for i, (text, lang) in enumerate(zip(texts, langs)):
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        rows.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                     len(lines) - len(set(lines)), repeated_words(words)))
        if len(text) >= MIN_CHARS_TO_COMPARE:
            chars[i] = char_histogram(text)
        if len(words) >= MIN_WORDS_TO_COMPARE:
            counts = Counter(words)
            for known in [lang] if lang in references else references:
                words_of[known][i] = word_histogram(counts, known)
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")[:5]])
    own = np.array([[lang == known or lang not in references for known in references] for lang in langs])
    own = own.reshape(len(texts), len(references))
    for name, distances in (("char_distance", [js_distance(chars, r[0]) for r in references.values()]),
                            ("word_distance", [js_distance(words_of[k], r[1]) for k, r in references.items()])):
        frame[name] = np.where(own, np.stack(distances, axis=1), np.inf).min(axis=1)
    return frame


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "char_distance double, word_distance double")


def with_verdict(documents: DataFrame, references: dict | None = None) -> DataFrame:
    """``documents`` with a struct column ``quality``: the measures, ``base_failed`` and ``kept``.

    Needs the columns text and lang; a column of the name ``quality`` is
    replaced, all others stay.  A null text counts as empty and fails for
    having too few words.  A null or unknown language is compared with the
    nearest reference.  ``references`` default to those of ``documents``.
    """
    references = language_references(documents) if references is None else references

    @F.pandas_udf(MEASURES)
    def measured(text: pd.Series, lang: pd.Series) -> pd.DataFrame:
        return measure(text.fillna("").to_list(), lang.to_list(), references)

    m = F.col("quality")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    ordinary = (m["char_distance"] <= MAX_CHAR_DISTANCE) & (m["word_distance"] <= MAX_WORD_DISTANCE)
    return (documents.withColumn("quality", measured("text", "lang"))
            .withColumn("quality", m.withField("base_failed", failed).withField("kept", ~failed & ordinary)))
