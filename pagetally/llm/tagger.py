"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Tags are 0 for other text and 1, 2, ... for the kinds of spans. ``fit`` trains on
labelled spans; ``tag`` scores texts of any length in overlapping windows, blends the
scores where these overlap, and finds the likeliest tags of each text as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HIDDEN = 8
#: Characters from one window to the next, and those it also sees on either side.
STRIDE, MARGIN = 256, 32
#: Windows scored at once, which bounds memory.
BATCH = 2048
TRAIN_WINDOW = 96


def _classes() -> np.ndarray:
    """Class of each ASCII character; 0 is what lies outside a text. Letters lose their case, digits are alike, all beyond ASCII are alike."""
    table = np.zeros(129, np.uint8)
    seen: dict[str, int] = {}
    for c in range(128):
        table[c] = seen.setdefault("0" if chr(c).isdigit() else chr(c).lower(), len(seen) + 1)
    table[128] = len(seen) + 1
    return table


CLASSES = _classes()
N_CLASSES = int(CLASSES.max()) + 1


def encode(text: str) -> np.ndarray:
    return CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


def _sigmoid_scaled(w: np.ndarray) -> np.ndarray:
    """Halve the inputs of the three gates, so that one tanh serves gates and candidates."""
    return np.concatenate([w[: 3 * HIDDEN] / 2, w[3 * HIDDEN :]]).astype(np.float32)


def _run(x: np.ndarray, embed: np.ndarray, recur: np.ndarray, keep: bool = False):
    """States (T, HIDDEN, B) of an LSTM over classes x (T, B); with ``keep`` also what its gradient needs."""
    n, b = x.shape
    embed, recur = _sigmoid_scaled(embed), _sigmoid_scaled(recur)
    states, cells, gates = np.empty((n, HIDDEN, b), np.float32), [], []
    h, c, z, m = np.zeros((HIDDEN, b), np.float32), np.zeros((HIDDEN, b), np.float32), np.empty((4 * HIDDEN, b), np.float32), np.empty((4 * HIDDEN, b), np.float32)
    for t in range(n):
        np.take(embed, x[t], axis=1, out=z, mode="clip")
        np.matmul(recur, h, out=m)
        z += m
        np.tanh(z, out=z)
        gate = z[: 3 * HIDDEN]
        gate *= 0.5
        gate += 0.5
        i, f, o, g = z[:HIDDEN], z[HIDDEN : 2 * HIDDEN], z[2 * HIDDEN : 3 * HIDDEN], z[3 * HIDDEN :]
        if keep:
            cells.append(c.copy())
            gates.append(z.copy())
        c *= f
        i *= g
        c += i
        h = np.tanh(c, out=states[t])
        h *= o
    return (states, cells, gates) if keep else states


def _back(x, recur, states, cells, gates, d_states):
    """Gradients of an LSTM's weights from those of its states."""
    d_embed, d_recur = np.zeros((4 * HIDDEN, N_CLASSES), np.float32), np.zeros_like(recur)
    dh, dc = np.zeros_like(states[0]), np.zeros_like(states[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g = np.split(gates[t], 4)
        new = np.tanh(cells[t] * f + i * g)
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - new**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * cells[t] * f * (1 - f), dh * new * o * (1 - o), dc * i * (1 - g**2)])
        hot = np.zeros((len(x[t]), N_CLASSES), np.float32)
        hot[np.arange(len(x[t])), x[t]] = 1
        d_embed += dz @ hot
        if t:
            d_recur += dz @ states[t - 1].T
        dh, dc = recur.T @ dz, dc * f
    return d_embed, d_recur


def _crf(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray):
    """Gradients of a CRF's negative log likelihood by scores (T, K, B) and moves (K, K), and the loss."""
    n, k, b = scores.shape
    total = lambda a, axis: (m := a.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis))
    ahead, after = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, n):
        ahead[t] = total(ahead[t - 1][:, None] + moves[..., None], 0) + scores[t]
    for t in range(n - 2, -1, -1):
        after[t] = total(moves[..., None] + (scores[t + 1] + after[t + 1])[None], 1)
    whole = total(ahead[-1], 0)
    hot = np.eye(k, dtype=np.float32)[tags].transpose(0, 2, 1)
    pairs = np.exp(ahead[:-1, :, None] + moves[None, ..., None] + (scores[1:] + after[1:])[:, None] - whole)
    d_moves = pairs.sum((0, 3)) - np.einsum("tib,tjb->ij", hot[:-1], hot[1:])
    path = (scores * hot).sum() + moves[tags[:-1], tags[1:]].sum()
    return (np.exp(ahead + after - whole) - hot) / b, d_moves / b, float(whole.sum() - path) / b


def fit(texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int, int]]], kinds: int, steps: int = 300, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights trained on texts with labelled spans ``(kind, start, end)``; kinds count from 1.

    Half of the training windows lie around a span, the others anywhere.
    """
    random = np.random.default_rng(seed)
    pad = np.zeros(TRAIN_WINDOW, np.uint8)
    x = np.concatenate([pad, *[part for t in texts for part in (encode(t), pad[:MARGIN])], pad])
    y, marks, at = np.zeros(len(x), np.int64), [], TRAIN_WINDOW
    for text, own in zip(texts, spans):
        for kind, start, end in own:
            y[at + start : at + end] = kind
            marks.append(at + start)
        at += len(text) + MARGIN
    k = kinds + 1
    w = {f"{name}{way}": random.normal(0, 0.3, shape).astype(np.float32) for way in "fb" for name, shape in (("embed", (4 * HIDDEN, N_CLASSES)), ("recur", (4 * HIDDEN, HIDDEN)))}
    w |= {"out": random.normal(0, 0.3, (k, 2 * HIDDEN)).astype(np.float32), "bias": np.zeros((k, 1), np.float32), "moves": np.zeros((k, k), np.float32)}
    for way in "fb":
        w[f"embed{way}"][HIDDEN : 2 * HIDDEN] += 1  # remember at first
    first, second = ({n: np.zeros_like(v) for n, v in w.items()} for _ in range(2))
    marks = np.array(marks or [TRAIN_WINDOW])
    for step in range(1, steps + 1):
        starts = np.concatenate([random.choice(marks, 64) - random.integers(0, TRAIN_WINDOW - 8, 64), random.integers(0, len(x) - TRAIN_WINDOW, 64)])
        index = np.clip(starts, 0, len(x) - TRAIN_WINDOW) + np.arange(TRAIN_WINDOW)[:, None]
        xs, ys = x[index], y[index]
        ahead, back = _run(xs, w["embedf"], w["recurf"], True), _run(xs[::-1], w["embedb"], w["recurb"], True)
        states = np.concatenate([ahead[0], back[0][::-1]], 1)
        d_scores, d_moves, _ = _crf(w["out"] @ states + w["bias"], w["moves"], ys)
        d_states = w["out"].T @ d_scores
        grads = {"out": np.einsum("tkb,thb->kh", d_scores, states), "bias": d_scores.sum((0, 2))[:, None], "moves": d_moves}
        grads["embedf"], grads["recurf"] = _back(xs, w["recurf"], *ahead, d_states[:, :HIDDEN])
        grads["embedb"], grads["recurb"] = _back(xs[::-1], w["recurb"], *back, d_states[::-1, HIDDEN:])
        norm = max(1.0, np.sqrt(sum(float((g**2).sum()) for g in grads.values())) / 5)
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for name, g in grads.items():  # Adam
            g = g / norm
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g**2 - second[name])
            w[name] -= (rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def emissions(texts: Sequence[str], w: dict[str, np.ndarray]) -> np.ndarray:
    """Scores (K, N) of each tag for all characters of the texts, whose windows start anew with each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    n, width = int(sizes.sum()), STRIDE + 2 * MARGIN
    x = np.concatenate([*map(encode, texts), np.zeros(width, np.uint8)])  # 0 is what lies outside a text
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - 2 * MARGIN) // STRIDE), 1), 0)
    order = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + order
    lengths = np.minimum(np.repeat(sizes, counts) - order, width)
    last = np.repeat(sizes, counts) - order == lengths
    # Two windows of a text that overlap add up there, with weights that fall towards their ends, where they see less.
    ramp = ((np.arange(2 * MARGIN, dtype=np.float32) + 0.5) / (2 * MARGIN))[:, None]
    steps, tail, parts = np.arange(width), np.zeros((2 * MARGIN, len(w["out"])), np.float32), []
    for at in range(0, len(starts), BATCH):
        start, length, final = starts[at : at + BATCH], lengths[at : at + BATCH], last[at : at + BATCH]
        seen = np.lib.stride_tricks.sliding_window_view(x, width)[start]
        short = np.flatnonzero(length < width)
        inside = steps < length[short, None]
        # Both ways, a window begins with text; what it has beyond a short one comes last.
        turned = np.where(inside, length[short, None] - 1 - steps, steps)
        seen[short] *= inside
        back = seen[:, ::-1].copy()
        back[short] = np.take_along_axis(seen[short], turned, 1)
        scores = w["out"][:, :HIDDEN] @ _run(np.ascontiguousarray(seen.T), w["embedf"], w["recurf"])
        other = (w["out"][:, HIDDEN:] @ _run(np.ascontiguousarray(back.T), w["embedb"], w["recurb"]))[::-1]
        ends = np.take_along_axis(other[::-1, :, short], turned.T[:, None], 0)
        scores += other
        scores[:, :, short] += ends - other[:, :, short]
        scores = np.ascontiguousarray(scores.transpose(2, 0, 1))
        scores[~final, STRIDE:] *= ramp[::-1]
        later = order[at : at + BATCH] > 0
        before = np.concatenate([tail[None], scores[:-1, STRIDE:]])[later]
        tail = scores[-1, STRIDE:].copy()
        scores[later, : 2 * MARGIN] = scores[later, : 2 * MARGIN] * ramp + before
        parts.append(scores[steps < np.where(final, length, STRIDE)[:, None]])
    return np.ascontiguousarray(np.concatenate(parts).T) + w["bias"] if parts else np.zeros((len(w["out"]), n), np.float32)


def decode(scores: np.ndarray, moves: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """The likeliest tags of texts of these sizes, by scores (K, N) of their characters and moves (K, K) between tags.

    Where one tag leads by more than any moves to and from its neighbours can make up for, it is
    certain. That parts the texts into short runs, which are decoded side by side.
    """
    k, n = scores.shape
    first = np.zeros(n + 1, bool)
    first[np.cumsum([0, *sizes])] = True
    into = np.maximum((moves[:, None, :] - moves[:, :, None]).max(0), 0)  # [tag, other]
    onward = np.maximum((moves[None, :, :] - moves[:, None, :]).max(2), 0)
    tags = np.full(n, k, np.uint8)  # k: not known yet
    for tag in range(k):
        left = np.flatnonzero(tags == k)
        own = scores[:, left]
        lead = own[tag] - own > (into + onward)[tag][:, None] + 1e-3
        lead[tag] = True
        tags[left[lead.all(0)]] = tag
    unknown = np.concatenate([[False], tags == k, [False]])
    starts = np.flatnonzero(unknown[1:-1] & (~unknown[:-2] | first[:-1]))
    ends = np.flatnonzero(unknown[1:-1] & (~unknown[2:] | first[1:])) + 1
    if not len(starts):
        return tags
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, ends = starts[order], ends[order]
    lengths = ends - starts
    scores = scores.copy()
    inner = ~first[starts]
    scores[:, starts[inner]] += moves[tags[starts[inner] - 1]].T
    inner = ~first[ends]
    scores[:, ends[inner] - 1] += moves[:, tags[ends[inner]]]
    longer = np.searchsorted(-lengths, -np.arange(lengths[0] + 1))  # runs with more than so many characters
    for t in range(1, lengths[0]):
        at = starts[: longer[t]] + t
        best = (scores[:, None, at - 1] + moves[..., None]).max(0)
        scores[:, at] += best - best.max(0)
    for t in range(lengths[0] - 1, -1, -1):
        at, on = starts[: longer[t]] + t, longer[t + 1]
        ahead = scores[:, at]
        ahead[:, :on] += moves[:, tags[at[:on] + 1]]
        tags[at] = ahead.argmax(0)
    return tags


def tag(texts: Sequence[str], w: dict[str, np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The spans ``(kind, start, end)`` that the model finds in each text, in order."""
    sizes = [len(t) for t in texts]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not sum(sizes):
        return found
    tags = decode(emissions(texts, w), w["moves"], sizes)
    ends = np.cumsum(sizes)
    edges = np.union1d(np.flatnonzero(np.diff(tags)) + 1, [0, *ends])
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        if tags[start]:
            doc = int(np.searchsorted(ends, start, "right"))
            before = int(ends[doc]) - sizes[doc]
            found[doc].append((int(tags[start]), start - before, end - before))
    return found
