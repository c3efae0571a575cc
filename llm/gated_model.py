"""A small gated recurrent network over word symbols, trained by truncated backpropagation in numpy.

The output softmax is factored: first the class of the next symbol, then the symbol within its class.
"""

from __future__ import annotations

import numpy as np

CLASSES, MEMBERS = 16, 16
SYMBOLS = CLASSES * MEMBERS
HIDDEN = 16
#: Steps that gradients flow back, and steps scored at a time.
WINDOW = 16
END = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Of logits, in place. They stay small: states lie in (-1, 1) and weights move in small steps."""
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[1], dtype=x.dtype))[:, None]
    return x


class GatedModel:
    """Parameters live in one flat vector, so that replicas can be averaged."""

    shapes = {"inputs": (SYMBOLS, 3 * HIDDEN), "inner": (HIDDEN, 3 * HIDDEN), "cls": (HIDDEN, CLASSES),
              "cls_bias": (CLASSES,), "member": (CLASSES, HIDDEN, MEMBERS), "member_bias": (CLASSES, MEMBERS)}

    def __init__(self, flat: np.ndarray):
        self.flat, self.parts, at = np.ascontiguousarray(flat, dtype=np.float32), {}, 0
        for name, shape in self.shapes.items():
            self.parts[name] = self.flat[at:at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        self.size = at

    @classmethod
    def fresh(cls, counts: np.ndarray) -> GatedModel:
        """Start as the plain symbol frequencies; the same counts give the same start."""
        size = sum(int(np.prod(s)) for s in cls.shapes.values())
        model = cls(np.random.default_rng(7).normal(0, 0.1, size))
        table = (counts + 1.0).reshape(CLASSES, MEMBERS)
        model.parts["cls_bias"][:] = np.log(table.sum(axis=1) / table.sum())
        model.parts["member_bias"][:] = np.log(table / table.sum(axis=1, keepdims=True))
        return model

    def _step(self, h: np.ndarray, symbol: np.ndarray) -> tuple:
        own, back = self.parts["inputs"][symbol], h @ self.parts["inner"]
        gates = _sigmoid(own[:, :2 * HIDDEN] + back[:, :2 * HIDDEN])
        z, r, back = gates[:, :HIDDEN], gates[:, HIDDEN:], back[:, 2 * HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN:] + r * back)
        return h + z * (new - h), (z, r, back, new)

    @staticmethod
    def _by_class(target: np.ndarray) -> tuple[np.ndarray, list[slice]]:
        """An order in which targets of a class stand together, and where each class does."""
        order = np.argsort((target >> 4).astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(target >> 4, minlength=CLASSES)).tolist()
        return order, [slice(a, b) for a, b in zip([0, *ends], ends)]

    def log_probability(self, h: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target symbol, given the states before it."""
        order, places = self._by_class(target)
        h, member = h[order], target[order] & 15
        logits = h @ self.parts["cls"] + self.parts["cls_bias"]
        within = np.empty_like(logits)
        found = np.empty(len(h), dtype=logits.dtype)
        for k, rows in enumerate(places):
            within[rows] = h[rows] @ self.parts["member"][k] + self.parts["member_bias"][k]
            found[rows] = logits[rows, k]
        found += within[np.arange(len(h)), member]
        ones = np.ones(CLASSES, dtype=np.float32)   # a product sums short rows faster than sum() does
        found -= np.log((np.exp(logits) @ ones) * (np.exp(within) @ ones))
        out = np.empty_like(found)
        out[order] = found
        return out

    def train(self, symbols: np.ndarray, rate: float = 0.01) -> None:
        """One pass over a run of symbols in which END closes every text, read as parallel streams."""
        streams = int(np.clip(len(symbols) // (WINDOW * 100), 4, 256))
        length = len(symbols) // streams
        if length < 2:
            return
        data = symbols[:streams * length].reshape(streams, length).T
        h = np.zeros((streams, HIDDEN), dtype=np.float32)
        mean, power = np.zeros_like(self.flat), np.zeros_like(self.flat)
        for step, begin in enumerate(range(0, length - 1, WINDOW), 1):
            previous, target = data[begin:begin + WINDOW], data[begin + 1:begin + 1 + WINDOW]
            previous = previous[:len(target)]
            h, gradient = self._window(h, previous, target)
            mean += 0.1 * (gradient - mean)
            power += 0.01 * (gradient * gradient - power)
            self.flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-6)

    def _window(self, h: np.ndarray, previous: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State after a window and the mean gradient of its loss; gradients stop at the window's start."""
        kept, states, before = [], [], []
        for symbol in previous:
            h = np.where((symbol == END)[:, None], np.float32(0), h)   # a new text starts from nothing
            before.append(h)
            h, inner = self._step(h, symbol)
            kept.append(inner)
            states.append(h)
        gradient = GatedModel(np.zeros_like(self.flat))
        g, flat_h, flat_t = gradient.parts, np.concatenate(states), target.ravel()
        order, places = self._by_class(flat_t)
        flat_h, member = flat_h[order], flat_t[order] & 15
        p = _softmax(flat_h @ self.parts["cls"] + self.parts["cls_bias"])
        within = np.empty_like(p)
        for k, rows in enumerate(places):
            p[rows, k] -= 1
            within[rows] = flat_h[rows] @ self.parts["member"][k] + self.parts["member_bias"][k]
        within = _softmax(within)
        within[np.arange(len(within)), member] -= 1
        g["cls"][:], g["cls_bias"][:] = flat_h.T @ p, p.sum(axis=0)
        back = p @ self.parts["cls"].T
        for k, rows in enumerate(places):
            g["member"][k], g["member_bias"][k] = flat_h[rows].T @ within[rows], within[rows].sum(axis=0)
            back[rows] += within[rows] @ self.parts["member"][k].T
        dh_all = np.empty_like(back)
        dh_all[order] = back
        dh_all = dh_all.reshape(len(previous), -1, HIDDEN)
        dh = np.zeros_like(h)
        d_inputs = np.empty((len(previous), len(h), 3 * HIDDEN), dtype=np.float32)
        d_inner = np.empty_like(d_inputs)
        for t in range(len(previous) - 1, -1, -1):
            (z, r, back, new), old, d_in, d_back = kept[t], before[t], d_inputs[t], d_inner[t]
            dh += dh_all[t]
            held = dh * (1 - z)
            d_in[:, :HIDDEN] = held * (new - old) * z
            d_new = dh * z * (1 - new * new)
            d_in[:, 2 * HIDDEN:] = d_new
            d_back[:, 2 * HIDDEN:] = d_new = d_new * r
            d_in[:, HIDDEN:2 * HIDDEN] = d_new * back * (1 - r)
            d_back[:, :2 * HIDDEN] = d_in[:, :2 * HIDDEN]
            dh = held + d_back @ self.parts["inner"].T
            dh[previous[t] == END] = 0
        g["inner"][:] = np.concatenate(before).T @ d_inner.reshape(-1, 3 * HIDDEN)
        flat_in, order = d_inputs.reshape(-1, 3 * HIDDEN), np.argsort(previous.ravel(), kind="stable")
        seen, first = np.unique(previous.ravel()[order], return_index=True)
        g["inputs"][seen] = np.add.reduceat(flat_in[order], first)
        scale = np.float32(1 / target.size)
        return h, np.clip(gradient.flat * scale, -1, 1)

    def score(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log probability of each whole text; its state is carried from window to window."""
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, length = first[:-1][order], length[order]
        total = np.zeros(len(order))
        h, previous = np.zeros((len(order), HIDDEN), dtype=np.float32), np.full(len(order), END)
        states, targets, rows = [], [], []
        for t in range(int(length[0]) if len(length) else 0):
            open_texts = int(np.searchsorted(-length, -t, side="left"))   # longer than t
            h, _ = self._step(h[:open_texts], previous[:open_texts])
            previous = symbols[begin[:open_texts] + t]
            states.append(h)
            targets.append(previous)
            rows.append(np.arange(open_texts))
            if len(states) == WINDOW or t + 1 == length[0]:
                found = self.log_probability(np.concatenate(states), np.concatenate(targets))
                total += np.bincount(np.concatenate(rows), weights=found, minlength=len(total))
                states, targets, rows = [], [], []
        out = np.empty_like(total)
        out[order] = total
        return out
