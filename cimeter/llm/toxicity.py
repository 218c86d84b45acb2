"""Toxicity scores of whole texts from a recurrent network over words and their characters.

A text is read in overlapping windows of words, and scores as its worst window.
Each word enters with what training texts say about it: the log-odds of the
word itself among toxic and clean documents, and those of its character
sequences, which also speak for words never seen in training.

The network is trained on the driver with a sample of labelled documents,
``TRAINING_DOCUMENTS`` at most; every document is scored in the cluster.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.llm import recurrent

TRAINING_DOCUMENTS = 10_000
WINDOW, STEP = 32, 16
HIDDEN = 8
INPUTS = 3
MIN_DOCUMENTS = 5
GRAM = 5
MARKS = "\"'.,;:!?()[]{}<>|#$%&*-_+=~/\\"
WORDS_REMEMBERED = 400_000
WINDOWS_AT_ONCE = 4096


def _grams(word: str) -> list[str]:
    """Character sequences of a word, with its start and end marked."""
    marked = f"<{word}>"
    return [marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1)]


def _log_odds(documents: Iterable[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """How much likelier toxic documents hold each word or sequence, in logarithms.

    Chance alone makes rare words look telling, so each value is drawn towards
    zero by twice its standard error; those that reach it are left out.
    """
    counts = Counter(), Counter()
    for found, label in zip(documents, toxic):
        counts[int(label)].update(found)
    clean, bad = len(toxic) - int(toxic.sum()), int(toxic.sum())
    keys = [key for key in counts[0].keys() | counts[1].keys() if counts[0][key] + counts[1][key] >= MIN_DOCUMENTS]
    in_clean, in_bad = (np.array([c[key] for key in keys]) + 0.5 for c in counts)
    odds = np.log(in_bad / (bad + 1)) - np.log(in_clean / (clean + 1))
    sure = np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * np.sqrt(1 / in_bad + 1 / in_clean))
    return {key: value for key, value in zip(keys, sure.tolist()) if value}


class _Rows(dict):
    """The row of each word in the table of inputs; ``new`` collects those to add."""

    def __init__(self, vector):
        self.vector, self.new = vector, []

    def __missing__(self, written: str) -> int:
        self.new.append(self.vector(written))
        self[written] = row = len(self) + 1
        return row


@dataclass
class ToxicityModel:
    words: dict[str, float]
    grams: dict[str, float]
    weights: recurrent.Weights

    def __post_init__(self):
        """Start anew to remember the inputs of words; row 0 is for places without a word."""
        self._rows, self._known = _Rows(self._vector), np.zeros((1, INPUTS), np.float32)

    def __getstate__(self):
        return {"words": self.words, "grams": self.grams, "weights": self.weights}

    def __setstate__(self, state):
        self.__init__(**state)

    def _vector(self, written: str) -> tuple[float, ...]:
        word = written.strip(MARKS)
        odds = [self.grams[g] for g in _grams(word) if g in self.grams] or (0.0,)
        return self.words.get(word, 0.0) / 4, max(odds) / 4, sum(odds) / len(odds) / 4

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All overlapping windows of some texts as inputs (WINDOW, windows, INPUTS), and the text of each."""
        if len(self._rows) > WORDS_REMEMBERED:
            self.__post_init__()
        parts, owners = [], []
        for i, text in enumerate(texts):
            numbers = np.array([*map(self._rows.__getitem__, text.lower().split())], np.int32)
            count = 1 + max(0, -(-(len(numbers) - WINDOW) // STEP))
            padded = np.zeros(WINDOW + (count - 1) * STEP, np.int32)
            padded[:len(numbers)] = numbers
            parts.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP])
            owners.append(np.full(count, i))
        if self._rows.new:
            self._known = np.concatenate([self._known, np.array(self._rows.new, np.float32)])
            self._rows.new.clear()
        return self._known[np.concatenate(parts).T], np.concatenate(owners)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The score of each text: that of its most toxic window."""
        best = np.zeros(len(texts))
        for group in _by_length(texts):
            x, owner = self.windows([texts[i] for i in group])
            for first in range(0, len(owner), WINDOWS_AT_ONCE):
                part = slice(first, first + WINDOWS_AT_ONCE)
                np.maximum.at(best, np.array(group)[owner[part]], recurrent.forward(self.weights, x[:, part]))
        return best


def _by_length(texts: list[str], chars: int = 1 << 20):
    """Indexes of texts in groups of about ``chars`` characters, to bound memory."""
    group, size = [], 0
    for i, text in enumerate(texts):
        group.append(i)
        size += len(text) + 1
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def train_model(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel | None:
    """A model of labelled texts, or None if they don't hold both labels.

    One half of the texts tells what words mean, the other half trains the
    network, so that it learns how far to trust the words.  Only documents have
    labels, so each stands for its most toxic window: at first by its words,
    then by the network itself.
    """
    toxic = np.array(toxic, np.float32)
    if len(set(toxic.tolist())) < 2:
        return None
    rng = np.random.default_rng(seed)
    known = [{word.strip(MARKS) for word in text.lower().split()} for text in texts[::2]]
    model = ToxicityModel(_log_odds(known, toxic[::2]),
                          _log_odds(({g for word in words for g in _grams(word)} for words in known), toxic[::2]),
                          recurrent.new_weights(INPUTS, HIDDEN, rng))
    labels = toxic[1::2] if len(set(toxic[1::2].tolist())) == 2 else toxic
    learning = texts[1::2] if labels is not toxic else texts
    for turn in range(3):
        chosen = []
        for group in _by_length(learning):
            x, owner = model.windows([learning[i] for i in group])
            worst = x[..., :2].max(axis=2).clip(0).sum(axis=0) if turn == 0 else recurrent.forward(model.weights, x)
            order = np.lexsort((worst, owner))
            last = order[np.append(np.diff(owner[order]) > 0, True)]
            chosen.append(x[:, last])
        x = np.concatenate(chosen, axis=1)
        importance = np.where(labels == 1, 0.5 / max(labels.mean(), 0.1), 1.0)
        recurrent.train(model.weights, x, labels, importance, rng)
    return model


def training_sample(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list, list]:
    """Texts and labels of at most ``most`` labelled documents, the same ones each time."""
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"] * 0x9E3779B1 % 1_000_003, row["doc_id"], row["text"] or ""))
    return [row["text"] or "" for row in rows], [row["toxic"] for row in rows]


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every document; a null text counts as empty.

    Without a model every score is 0.
    """
    def run(batches):
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = model.scores(texts) if model else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())],
                                             ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
