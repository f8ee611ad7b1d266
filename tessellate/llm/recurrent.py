"""A small gated recurrent language model in numpy.

The softmax over words is factored: first the class of the next word, then the
word within its class. Words outside the model's vocabulary share one class,
whose inner probabilities the caller supplies.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

STATE = 32
CLASSES = 32
#: Steps through which gradients run back; the state itself is carried on from window to window.
WINDOW = 16


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


@dataclass
class RecurrentModel:
    """``vocabulary`` holds sorted word hashes; word number ``len(vocabulary)`` stands for all others."""

    vocabulary: np.ndarray
    word_class: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, vocabulary: np.ndarray, counts: np.ndarray, seed: int = 0) -> RecurrentModel:
        """Classes take words by falling count so that each has about as large a share of the text."""
        order = np.argsort(-counts, kind="stable")
        share = np.cumsum(counts[order]) / max(counts.sum(), 1)
        word_class = np.empty(len(vocabulary) + 1, np.int64)
        word_class[order] = np.minimum((share * CLASSES).astype(np.int64), CLASSES - 1)
        word_class[-1] = CLASSES
        rng = np.random.default_rng(seed)
        shape = {"input": (len(vocabulary) + 1, 3 * STATE), "state": (STATE, 3 * STATE), "class": (STATE, CLASSES + 1), "class_bias": (CLASSES + 1,)}
        shape |= {"word": (len(vocabulary) + 1, STATE), "word_bias": (len(vocabulary) + 1,)}
        return cls(vocabulary, word_class, {k: (rng.standard_normal(s) * 0.1 * (len(s) > 1)).astype(np.float32) for k, s in shape.items()})

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of hashes."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def step(self, word: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state after reading ``word`` in state ``h``, and what the gradient needs."""
        a, u = self.weights["input"][word], h @ self.weights["state"]
        gates = sigmoid(a[:, : 2 * STATE] + u[:, : 2 * STATE])
        reset, keep = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(a[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
        return new + keep * (h - new), (word, h, reset, keep, new, u[:, 2 * STATE :])

    def members(self, target: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per class with a choice of words: its words, and where the targets are among them."""
        of = self.word_class[target]
        order = np.argsort(of, kind="stable")
        ends = np.cumsum(np.bincount(of, minlength=CLASSES + 1))
        words = [np.flatnonzero(self.word_class == c) for c in range(CLASSES)]
        return [(words[c], order[ends[c] - n : ends[c]]) for c in range(CLASSES) if (n := ends[c] - (ends[c - 1] if c else 0)) and len(words[c]) > 1]

    def log_probabilities(self, h: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target after state ``h``; for other words, that of their class."""
        w = self.weights
        out = log_softmax(h @ w["class"] + w["class_bias"])[np.arange(len(h)), self.word_class[target]]
        for words, rows in self.members(target):
            inner = log_softmax(h[rows] @ w["word"][words].T + w["word_bias"][words])
            out[rows] += inner[np.arange(len(rows)), np.searchsorted(words, target[rows])]
        return out

    def gradients(self, h: np.ndarray, before: np.ndarray, target: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over a window (time x batch), and the state after it."""
        w, kept, states = self.weights, [], []
        for word in before:
            h, saved = self.step(word, h)
            kept.append(saved)
            states.append(h)
        flat, wanted = np.concatenate(states), target.ravel()
        g = {k: np.zeros_like(v) for k, v in w.items()}
        d = np.exp(log_softmax(flat @ w["class"] + w["class_bias"]))
        d[np.arange(len(d)), self.word_class[wanted]] -= 1
        g["class"], g["class_bias"], back = flat.T @ d, d.sum(0), d @ w["class"].T
        for words, rows in self.members(wanted):
            d = np.exp(log_softmax(flat[rows] @ w["word"][words].T + w["word_bias"][words]))
            d[np.arange(len(rows)), np.searchsorted(words, wanted[rows])] -= 1
            g["word"][words], g["word_bias"][words] = d.T @ flat[rows], d.sum(0)
            back[rows] += d @ w["word"][words]
        back, dh, read = back.reshape(len(before), -1, STATE), np.zeros_like(h), []
        for (word, old, reset, keep, new, un), out in zip(reversed(kept), reversed(back)):
            dh = dh + out
            dnew = dh * (1 - keep) * (1 - new**2)
            da = np.concatenate([dnew * un * reset * (1 - reset), dh * (old - new) * keep * (1 - keep), dnew], 1)
            du = np.concatenate([da[:, : 2 * STATE], dnew * reset], 1)
            read.append(da)
            g["state"] += old.T @ du
            dh = dh * keep + du @ w["state"].T
        order = np.argsort(before, axis=None, kind="stable")
        words, begins = np.unique(before.ravel()[order], return_index=True)
        g["input"][words] = np.add.reduceat(np.concatenate(read[::-1])[order], begins)
        return {k: v / len(wanted) for k, v in g.items()}, h

    def train(self, stream: np.ndarray, start: int, batch: int = 512, rate: float = 0.01, least_steps: int = 60) -> RecurrentModel:
        """Truncated backpropagation over parallel stretches of one stream of word numbers (Adam).

        Stretches overlap by a few words where the stream can't be cut evenly, so every word is learned from.
        Short streams have fewer stretches than ``batch``, for at least ``least_steps`` updates.
        """
        if not len(stream):
            return self
        batch = min(max(len(stream) // (WINDOW * least_steps), 1), batch)
        length = -(-len(stream) // batch)
        places = np.arange(batch) * (len(stream) - length) // max(batch - 1, 1) + np.arange(length)[:, None]
        target, before = stream[places], np.append(start, stream[:-1])[places]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        h = np.zeros((batch, STATE), np.float32)
        for t, at in enumerate(range(0, length, WINDOW), 1):
            g, h = self.gradients(h, before[at : at + WINDOW], target[at : at + WINDOW])
            for k, v in g.items():
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.01 * (v * v - second[k])
                self.weights[k] -= (rate * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
        return self

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_flat(self, row: np.ndarray) -> RecurrentModel:
        """This model with the weights of such a row."""
        parts = np.split(row, np.cumsum([w.size for w in self.weights.values()])[:-1])
        return replace(self, weights={k: part.reshape(w.shape).copy() for (k, w), part in zip(self.weights.items(), parts)})

    def text_scores(self, words: np.ndarray, first: np.ndarray, start: int, steps: int = 32) -> np.ndarray:
        """Log probability of each whole text; text i has the word numbers first[i] to first[i + 1].

        All texts advance together, the longest first, so that those that have ended drop off the end.
        """
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, length = first[:-1][order], length[order]
        h, out = np.zeros((len(order), STATE), np.float32), np.zeros(len(order))
        before = np.full(len(order), start)
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for at in range(0, len(active), steps):
            states, targets, rows = [], [], []
            for t in range(at, min(at + steps, len(active))):
                n = active[t]
                h[:n], _ = self.step(before[:n], h[:n])
                before[:n] = words[begin[:n] + t]
                states.append(h[:n].copy())
                targets.append(before[:n].copy())
                rows.append(np.arange(n))
            out += np.bincount(np.concatenate(rows), self.log_probabilities(np.concatenate(states), np.concatenate(targets)), len(out))
        result = np.empty(len(order))
        result[order] = out
        return result
