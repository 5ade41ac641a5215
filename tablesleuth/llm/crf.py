"""A linear-chain conditional random field over numpy arrays."""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainField:
    """Labels 0 to ``labels - 1``; sequences start and end next to label 0."""

    def __init__(self, features: int, labels: int):
        self.emit = np.zeros((features, labels))
        self.move = np.zeros((labels, labels))

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, decay: float = 1e-3) -> None:
        """Maximises the likelihood of (features by token, labels) pairs, by gradient steps with momentum."""
        if not sequences:
            return
        longest = max(len(y) for _, y in sequences)
        x = np.zeros((len(sequences), longest, self.emit.shape[0]))
        y = np.zeros((len(sequences), longest), int)
        real = np.zeros((len(sequences), longest), bool)
        for k, (own, labels) in enumerate(sequences):
            x[k, :len(labels)], y[k, :len(labels)], real[k, :len(labels)] = own, labels, True
        labels = np.eye(self.emit.shape[1])
        flat = x.reshape(-1, x.shape[2])
        seen = self._pairs(y, real)
        speed_emit, speed_move = np.zeros_like(self.emit), np.zeros_like(self.move)
        for _ in range(steps):
            single, pair = self._expected(x @ self.emit, real)
            up_emit = flat.T @ ((labels[y] - single) * real[..., None]).reshape(len(flat), -1) / len(y) - decay * self.emit
            up_move = (seen - pair) / len(y) - decay * self.move
            speed_emit, speed_move = 0.9 * speed_emit + up_emit, 0.9 * speed_move + up_move
            self.emit += 0.5 * speed_emit
            self.move += 0.5 * speed_move

    def _pairs(self, y: np.ndarray, real: np.ndarray) -> np.ndarray:
        edge = np.zeros((len(y), 1), int)
        before = np.concatenate([edge, y], axis=1)
        after = np.concatenate([np.where(real, y, 0), edge], axis=1)
        used = np.concatenate([edge == 0, real], axis=1)  # a move into each token and one out of the last
        seen = np.zeros_like(self.move)
        np.add.at(seen, (before[used], after[used]), 1.0)
        return seen

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each token, and expected number of each move."""
        n, length, _ = scores.shape
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = self.move[0] + scores[:, 0]
        for t in range(1, length):
            new = _log_sum(forward[:, t - 1, :, None] + self.move, 1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], new, forward[:, t - 1])
        total = _log_sum(forward[:, -1] + self.move[:, 0], 1)
        backward[:, -1] = self.move[:, 0]
        for t in range(length - 2, -1, -1):
            new = _log_sum(self.move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], new, self.move[:, 0])
        single = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.zeros_like(self.move)
        pair[0] += single[:, 0].sum(axis=0)
        last = real.sum(axis=1) - 1
        pair[:, 0] += single[np.arange(n), last].sum(axis=0)
        for t in range(1, length):
            joint = np.exp(forward[:, t - 1, :, None] + self.move + (scores[:, t] + backward[:, t])[:, None, :]
                           - total[:, None, None])
            pair += (joint * real[:, t, None, None]).sum(axis=0)
        return single, pair

    def decode(self, x: np.ndarray) -> list[int]:
        """The best labels of one sequence (Viterbi)."""
        scores = x @ self.emit
        best, back = self.move[0] + scores[0], []
        for t in range(1, len(scores)):
            paths = best[:, None] + self.move
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + scores[t]
        label = int((best + self.move[:, 0]).argmax())
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return labels[::-1]
