"""A small convolutional text classifier in numpy.

A word's embedding is the sum of three rows of a hashed table: one for the word and two
for its first letters, so that inflected forms share what they have in common. Filters
of several widths slide over the words of a whole text, the strongest response of each
counts, and a linear layer turns those into a score. Only the positions of the strongest
responses get gradients, which keeps training cheap on long texts.

Any number of tasks can train at once, each on texts of its own: :func:`train` starts from
given weights, and the sums of what the tasks have learned make the next common weights.
"""

from __future__ import annotations

import sys
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

BUCKETS = 1 << 16
DIMENSION = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Steps of a task with few texts; one with many takes as many as see every text.
STEPS, BATCH, RATE = 250, 64, 0.08
SEED = 3
PREFIXES = (4, 5)
#: Words and beginnings in fewer texts are not learned from.
MIN_TEXTS = 3
PAD = max(WIDTHS) - 1
EDGES = ".,;:!?\"'()[]{}*_-"

#: Frequent function words, by which the language of a text is guessed.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was are this",
    "de": "der die und das von mit ist nicht den dem ein im",
    "fr": "le les et des est dans une pour du au avec pas",
    "es": "el los las del y que por para con una se como",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]
_LANGUAGE_OF = {w: k for k, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}


def word_rows(word: str) -> tuple[int, ...]:
    """Rows of the embedding table for a word; row 0 is kept for the gaps between texts.
    The last number is the language the word speaks for."""
    plain = word.lower().strip(EDGES)
    parts = [plain, *(f"{plain[:n]}-" for n in PREFIXES)]
    rows = (zlib.crc32(p.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) + 1 for p in parts)
    return (*rows, _LANGUAGE_OF.get(plain, len(FUNCTION_WORDS)))


class Words:
    """Texts as positions in a list of distinct words, the first of which is a gap."""

    def __init__(self, texts: list[str | None]) -> None:
        numbers: dict[str, int] = {"": 0}
        found = [np.array([numbers.setdefault(w, len(numbers)) for w in (t or "").split()] + [0] * PAD, np.int32)
                 for t in texts]
        self.at = np.concatenate(found)
        self.lengths = np.array([*map(len, found)])
        rows = np.array([(0,) * (len(PREFIXES) + 1) + (len(FUNCTION_WORDS),), *map(word_rows, list(numbers)[1:])])
        self.rows, self.speaks = rows[:, :-1], rows[:, -1]

    def pick(self, texts: np.ndarray) -> Words:
        """Some of the texts, with the words that occur in them."""
        some = object.__new__(Words)
        some.lengths = self.lengths[texts]
        ends = np.cumsum(self.lengths)
        used, some.at = np.unique(np.concatenate([self.at[ends[k] - self.lengths[k]:ends[k]] for k in texts]),
                                  return_inverse=True)
        some.rows, some.speaks = self.rows[used], self.speaks[used]
        return some

    def texts_with_rows(self) -> np.ndarray:
        """For every row of the embedding table, how many texts have it."""
        counts = np.zeros(BUCKETS, np.int64)
        for at in np.split(self.at, np.cumsum(self.lengths)[:-1]):
            counts[np.unique(self.rows[at])] += 1
        counts[0] = 0
        return counts

    def languages(self) -> np.ndarray:
        """The language guessed for each text: the one with most function words in it."""
        votes = np.zeros((len(self.lengths), len(LANGUAGES)))
        np.add.at(votes, (np.repeat(np.arange(len(self.lengths)), self.lengths), self.speaks[self.at]), 1)
        votes[:, -1] = 0.5
        return votes.argmax(1)


@dataclass
class TextClassifier:
    """Weights of the network and, per language, the logit from which a text is positive.

    For further training it also has the squared gradients so far of all weights, the number
    of texts learned from, and for each row of the embeddings the number of texts with it
    (``seen``) and of those among them that it was learned from (``used``)."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]  # width: (width, dimension, filters)
    biases: np.ndarray
    output: np.ndarray
    offset: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))
    squares: list[np.ndarray] = field(default_factory=list)
    texts: int = 0
    seen: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    used: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))

    @classmethod
    def untrained(cls) -> TextClassifier:
        """Random weights."""
        rng = np.random.default_rng(SEED)
        model = cls(rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32),
                    {w: rng.normal(0, 0.5, (w, DIMENSION, FILTERS)).astype(np.float32) for w in WIDTHS},
                    np.zeros(len(WIDTHS) * FILTERS, np.float32),
                    rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32))
        model.squares = [np.full_like(w, 1e-6) for w in model.weights()]
        return model

    def weights(self) -> list[np.ndarray]:
        """All weights, the embeddings first."""
        return [self.embeddings, *self.filters.values(), self.biases, self.output, self.offset]

    def sums(self) -> np.ndarray:
        """What was learned, times the number of texts it was learned from, as one vector.
        Those of several tasks can be added."""
        rows = np.hstack([np.ones((BUCKETS, 1)), self.embeddings, self.squares[0]]) * self.used[:, None]
        others = np.concatenate([[1.0], *map(np.ravel, self.weights()[1:]), *map(np.ravel, self.squares[1:])]) * self.texts
        return np.concatenate([self.seen, rows.ravel(), others]).astype(np.float32)

    def take(self, sums: np.ndarray) -> None:
        """Set the weights to the means in added :meth:`sums`. Rows of the embeddings that too
        few texts have say nothing from then on."""
        self.seen, rows, others = np.split(sums, [BUCKETS, BUCKETS * (2 + 2 * DIMENSION)])
        rows = rows.reshape(BUCKETS, -1)
        self.texts, learned = round(float(others[0])), rows[:, 0] > 0
        for k, values in enumerate((self.embeddings, self.squares[0])):
            values[learned] = rows[learned, 1 + k * DIMENSION:][:, :DIMENSION] / rows[learned, :1]
        self.embeddings[self.seen < MIN_TEXTS] = 0
        at = 1
        for values in (*self.weights()[1:], *self.squares[1:]):
            values[:] = (others[at:at + values.size] / others[0]).reshape(values.shape)
            at += values.size

    def responses(self, words: Words) -> np.ndarray:
        """What every filter says at every position."""
        known = self.embeddings[words.rows].sum(1)
        parts = []
        for width, weights in self.filters.items():
            part = (known @ weights[0])[words.at]
            for step in range(1, width):
                part[:-step] += (known @ weights[step])[words.at[step:]]
            parts.append(part)
        return np.hstack(parts) + self.biases

    def logits(self, words: Words) -> np.ndarray:
        starts = np.cumsum(words.lengths) - words.lengths
        return np.maximum(np.maximum.reduceat(self.responses(words), starts), 0) @ self.output + self.offset

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text; 0.5 is the threshold of its language."""
        if not texts:
            return np.empty(0)
        words = Words(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(words) - self.thresholds[words.languages()], -30, 30)))


def train(texts: list[str | None], labels: np.ndarray, positive_share: float,
          start: TextClassifier | None = None) -> TextClassifier:
    """Fit a classifier to labelled texts, from the weights of ``start`` if given. Batches have
    as many positive as negative texts, and every text is in one at least. Without texts of
    both labels and without ``start``, all texts get the label that most have by
    ``positive_share``."""
    model, rng = start or TextClassifier.untrained(), np.random.default_rng(SEED)
    pools = [p for p in (rng.permutation(np.flatnonzero(labels == k)) for k in (0, 1)) if len(p)]
    if not start and len(pools) < 2:
        model.output[:] = 0
        model.offset[:] = 5.0 if positive_share > 0.5 else -5.0
        return model
    if not pools:
        return model
    examples, half = Words(texts), BATCH // 2
    own = examples.texts_with_rows()
    known = (model.seen if model.seen.any() else own) >= MIN_TEXTS
    model.embeddings = model.embeddings * known[:, None]
    names = [*(f"filters{w}" for w in model.filters), "biases", "output", "offset"]
    squares = dict(zip(["embeddings", *names], model.squares))

    def descend(name: str, weights: np.ndarray, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        seen = squares[name]
        seen[rows] += gradient ** 2
        weights[rows] -= RATE * gradient / np.sqrt(seen[rows])

    for step in range(max(STEPS, -(-max(map(len, pools)) // half))):
        chosen = np.concatenate([p.take(np.arange(step * half, (step + 1) * half), mode="wrap") for p in pools])
        words = examples.pick(chosen)
        said = model.responses(words)
        starts = np.cumsum(words.lengths) - words.lengths
        peaks = np.stack([s + said[s:s + n].argmax(0) for s, n in zip(starts, words.lengths)])
        pooled = np.maximum(np.take_along_axis(said, peaks, 0), 0)
        error = (1 / (1 + np.exp(-np.clip(pooled @ model.output + model.offset, -30, 30))) - labels[chosen]) / BATCH
        back = (error[:, None] * model.output * (pooled > 0)).astype(np.float32)
        descend("output", model.output, pooled.T @ error)
        model.offset -= RATE * error.sum()
        descend("biases", model.biases, back.sum(0))
        rows, slopes = [], []
        for k, (width, weights) in enumerate(model.filters.items()):
            own_filters = slice(k * FILTERS, (k + 1) * FILTERS)
            change = np.empty_like(weights)
            for place in range(width):
                table = words.rows[words.at[np.minimum(peaks[:, own_filters] + place, len(words.at) - 1)]]
                change[place] = np.einsum("bfd,bf->df", model.embeddings[table].sum(2), back[:, own_filters])
                slopes.append(np.repeat((back[:, own_filters, None] * weights[place].T).reshape(-1, DIMENSION), table.shape[2], 0))
                rows.append(table.ravel())
            descend(f"filters{width}", weights, change)
        touched, place = np.unique(np.concatenate(rows), return_inverse=True)
        gradient = np.zeros((len(touched), DIMENSION), np.float32)
        np.add.at(gradient, place, np.concatenate(slopes))
        descend("embeddings", model.embeddings, gradient * known[touched, None], touched)
    model.texts, model.seen, model.used = len(texts), own, own * known
    return model


def thresholds(logits: np.ndarray, labels: np.ndarray, languages: np.ndarray, counts: np.ndarray, share: float) -> np.ndarray:
    """Per language the logit that errs least, in the middle of the gap around it, for a stream
    in which ``share`` of the texts are positive. ``counts`` texts have the same logit, label
    and language. A language with few examples leans on those of all languages."""
    found = []
    line, place = np.unique(logits, return_inverse=True)
    for k in range(len(LANGUAGES)):
        weight = counts * np.where(languages == k, 1.0, 0.02)
        weight = weight * np.where(labels == 1, share / max(1, (weight * labels).sum()),
                                   -(1 - share) / max(1, (weight * (1 - labels)).sum()))
        costs = np.concatenate(([0], np.cumsum(np.bincount(place, weight))))  # of calling the first so many negative, up to a constant
        best = np.flatnonzero(costs <= costs.min() + 1e-12)
        edges = np.concatenate(([line[0] - 1], line, [line[-1] + 1]))
        middle = best[len(best) // 2]
        found.append((edges[middle] + edges[middle + 1]) / 2)
    return np.array(found)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
