"""A convolutional classifier of texts: hashed word embeddings, filters of several widths and max pooling.

After Kim, "Convolutional Neural Networks for Sentence Classification" (2014). A word's vector is the
sum of two hashed embeddings, one for the word and one for its stem, so that a form which training has
not seen still resembles its relatives.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lobbygraph.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    find_true_runs,
)
from lobbygraph.llm.folding import SPACE, fold_texts

BUCKET_BITS = 22
STEM_LETTERS = 5
# Where AdaGrad's sum of squared gradients starts.
INITIAL_ACCUMULATOR = 0.1


class Words(NamedTuple):
    """The words of some texts, a row for each with two ``ids``, and the ``lengths`` of the texts."""

    ids: np.ndarray
    lengths: np.ndarray

    def of_texts(self, texts: np.ndarray) -> "Words":
        lengths = self.lengths[texts]
        return Words(
            self.ids.take(
                concat_ranges(lengths_to_offsets(self.lengths)[texts], lengths), axis=0
            ),
            lengths,
        )

    def held(self) -> tuple[np.ndarray, np.ndarray]:
        """Each pair of a text and a bucket that it has, once."""
        owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        pairs = np.concatenate(
            [_distinct(owners << BUCKET_BITS | column) for column in self.ids.T]
        )
        return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


class BucketCounts(NamedTuple):
    """How many ``texts`` have each of the ascending ``buckets`` and how many of them are positive, and the totals."""

    buckets: np.ndarray
    texts: np.ndarray
    positives: np.ndarray
    all_texts: int
    all_positives: int


def hash_words(texts: list[str]) -> Words:
    """The buckets of each folded word and of its stem. Words have the even buckets and stems the odd ones."""
    symbols, bounds, _ = fold_texts(texts)
    starts, ends = find_true_runs(symbols != SPACE)
    hashes = [
        span_hashes(symbols, starts, stops)
        for stops in (ends, np.minimum(ends, starts + STEM_LETTERS))
    ]
    buckets = (np.column_stack(hashes) >> (65 - BUCKET_BITS)).astype(
        np.int32
    ) * 2 + np.arange(2, dtype=np.int32)
    return Words(buckets, np.diff(np.searchsorted(starts, bounds)))


class Network(NamedTuple):
    """The learned weights.

    ``embeddings`` has a row of zeros, for padding and unknown words, and then one for each of the known
    ``buckets``. ``filters`` is indexed by place in the window, filter and dimension, and is 0 beyond
    each filter's own width. ``output`` has a weight for each pooled filter and a bias.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def row_of_bucket(self) -> np.ndarray:
        rows = np.zeros(1 << BUCKET_BITS, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([weights.ravel() for weights in self[1:]])

    @classmethod
    def viewing(
        cls, buckets: np.ndarray, flat: np.ndarray, shapes: list[tuple[int, ...]]
    ) -> "Network":
        """The network whose weights have these ``shapes`` and share their memory with ``flat``."""
        parts = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes[:-1]]))
        return cls(
            buckets, *(part.reshape(shape) for part, shape in zip(parts, shapes))
        )


class ForwardPass:
    """A pass of the network over texts whose ``words`` are given as rows of its embeddings.

    A window starts at every word and after the last. Padding keeps it from reaching the next text.
    """

    def __init__(self, network: Network, words: Words) -> None:
        self._network = network
        widest = len(network.filters)
        bounds = lengths_to_offsets(words.lengths + widest)
        self._starts = bounds[:-1]
        self._ends = bounds[:-1] + words.lengths + 1
        self._rows = np.zeros((bounds[-1] + widest, 2), np.int32)
        self._rows[concat_ranges(self._starts, words.lengths)] = words.ids
        vectors = sum(network.embeddings.take(rows, axis=0) for rows in self._rows.T)
        self._windows = np.hstack(
            [vectors[place : place + bounds[-1] + 1] for place in range(widest)]
        )
        self._responses = np.hstack(network.filters) @ self._windows.T
        edges = np.column_stack((self._starts, self._ends)).ravel()
        self._pooled = np.maximum(
            np.maximum.reduceat(self._responses, edges, axis=1)[:, ::2].T
            + network.biases,
            0,
        )
        # Summed row by row, a text's logit does not depend on how many others are read with it.
        self.logits = (self._pooled * network.output[:-1]).sum(
            axis=1, dtype=np.float64
        ) + network.output[-1]

    def gradients(self, errors: np.ndarray) -> Network:
        """The gradient of ``errors . logits``. Its ``buckets`` are the rows of the embeddings that it touches."""
        network = self._network
        spans = zip(self._starts, self._ends)
        peaks = np.array(
            [
                start + self._responses[:, start:end].argmax(axis=1)
                for start, end in spans
            ]
        )
        by_filter = errors[:, None] * network.output[:-1] * (self._pooled > 0)
        widest, count, dimensions = network.filters.shape
        filters = np.einsum("tf,tfw->fw", by_filter, self._windows[peaks]).reshape(
            count, widest, dimensions
        )

        by_word = by_filter[:, None, :, None] * network.filters
        rows, owners = np.unique(
            self._rows[peaks[:, None, :] + np.arange(widest)[:, None]],
            return_inverse=True,
        )
        cells = owners[..., None] * dimensions + np.arange(dimensions)
        shares = np.broadcast_to(by_word[..., None, :], cells.shape)
        embeddings = (
            np.bincount(cells.ravel(), shares.ravel()).reshape(-1, dimensions)
            * (rows > 0)[:, None]
        )
        output = np.append(errors @ self._pooled, errors.sum())
        return Network(
            rows, embeddings, filters.swapaxes(0, 1), by_filter.sum(axis=0), output
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class CnnTrainer:
    """The shape of the network, and how AdaGrad fits it to the log loss.

    Only buckets that ``least_texts`` examples have get an embedding. In each step a share ``dropout`` of
    the embeddings is hidden, so that every telling word of a text is learned and not just the strongest.
    Training takes at least ``steps`` steps, and as many more as it needs to read every example.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 12
    least_texts: int = 3
    dropout: float = 0.5
    rate: float = 0.03
    batch: int = 32
    steps: int = 400

    def fit(self, words: Words, labels: np.ndarray) -> Network:
        """A network for texts of ``hashed_words`` with ``labels`` of 0 and 1. The same input gives the same one."""
        random = np.random.default_rng(0)
        owners, held = words.held()
        buckets, members, texts = np.unique(
            held, return_inverse=True, return_counts=True
        )
        counts = BucketCounts(
            buckets,
            texts,
            np.bincount(members, labels[owners]),
            len(labels),
            labels.sum(),
        )
        network = self.initial(counts, random)
        squares = Network(
            *(
                np.full(weights.shape, INITIAL_ACCUMULATOR, np.float32)
                for weights in network
            )
        )
        self.descend(network, squares, words, labels, random)
        return network

    def descend(
        self,
        network: Network,
        squares: Network,
        words: Words,
        labels: np.ndarray,
        random: np.random.Generator,
    ) -> None:
        """Go on training with all of these texts, changing ``network`` and its summed squared gradients in place."""
        if not len(labels):
            return
        words = words._replace(ids=network.row_of_bucket().take(words.ids))
        in_use = network.filters != 0
        draws = self.batch * max(self.steps, -(-len(labels) // self.batch))
        order = np.concatenate(
            [random.permutation(len(labels)) for _ in range(-(-draws // len(labels)))]
        )
        for texts in order[:draws].reshape(-1, self.batch):
            ids, lengths = words.of_texts(texts)
            reading = ForwardPass(
                network,
                Words(
                    ids * (random.random(ids.shape, np.float32) >= self.dropout),
                    lengths,
                ),
            )
            rows, *gradients = reading.gradients(
                sigmoid(reading.logits) - labels[texts]
            )
            for weights, squared, gradient, part in zip(
                network[1:], squares[1:], gradients, (rows, ..., ..., ...)
            ):
                squared[part] += gradient * gradient
                weights[part] -= self.rate * gradient / np.sqrt(squared[part])
            network.filters[~in_use] = 0

    def initial(self, counts: BucketCounts, random: np.random.Generator) -> Network:
        """Max pooling learns only from the windows that win, and among thousands a telling one rarely would.

        So the first dimension starts as how strongly a bucket goes with the label, and the rest as noise.
        """
        buckets, texts, positives = (
            column[counts.texts >= self.least_texts] for column in counts[:3]
        )
        prior = (counts.all_positives + 0.1) / (counts.all_texts + 1)

        embeddings = random.normal(0, 0.02, (len(buckets) + 1, self.dimensions))
        embeddings[1:, 0] = _association_score(positives, texts, prior)
        embeddings[0] = 0
        widths = np.repeat(self.widths, self.filters_per_width)
        filters = random.normal(
            0, 0.3, (max(self.widths), len(widths), self.dimensions)
        )
        filters *= (np.arange(max(self.widths))[:, None] < widths)[..., None]
        output = np.append(np.zeros(len(widths)), np.log(prior / (1 - prior)))
        weights = (embeddings, filters, np.zeros(len(widths)), output)
        return Network(
            buckets.astype(np.int32), *(part.astype(np.float32) for part in weights)
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) > 0]


def _association_score(
    positives: np.ndarray, texts: np.ndarray, prior: float
) -> np.ndarray:
    """From 0 to 1, how surely a bucket's share of positive texts exceeds ``prior``, by Wilson's lower bound."""
    share, doubt = positives / texts, 9 / texts
    least = (
        share + doubt / 2 - np.sqrt(doubt * share * (1 - share) + doubt * doubt / 4)
    ) / (1 + doubt)
    return np.maximum(least - prior, 0) / (1 - prior)
