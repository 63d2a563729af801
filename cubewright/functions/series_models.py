"""Per-series model kernels run inside grouped Spark tasks.

Series are short (one value per year). Holt and ARIMA take many of one length
at once, a row each, because array operations on a single one cost more by their
number than by their size. Parameter searches are vectorised over a
grid of candidate parameters and refined coarse to fine around the best
candidates, which makes results repeatable for a given series, whatever others are fitted with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np


def _refine(objective, centers: np.ndarray, step: float, rounds: int, lo: float, hi: float) -> np.ndarray:
    """Shrink a 9 x 9 grid around every candidate of every series at once, `rounds` times.

    centers is series x candidates x 2; objective maps two parameter arrays of
    one row per series to objective values (lower is better).
    """
    offsets = np.linspace(-1.0, 1.0, 9)
    c = np.array(centers, dtype=float)
    n, k = c.shape[:2]
    for _ in range(rounds):
        p = np.clip(c[..., 0, None, None] + step * offsets[:, None], lo, hi)
        q = np.clip(c[..., 1, None, None] + step * offsets[None, :], lo, hi)
        p, q = np.broadcast_arrays(p, q)
        vals = objective(p.reshape(n, -1), q.reshape(n, -1)).reshape(n, k, -1)
        best = np.argmin(np.where(np.isfinite(vals), vals, np.inf), axis=2)[..., None]
        c = np.concatenate([np.take_along_axis(x.reshape(n, k, -1), best, axis=2) for x in (p, q)], axis=2)
        step /= 4.0
    return c


def _best(values: np.ndarray, keep: int, *of: np.ndarray) -> np.ndarray:
    """The parameters `of` the `keep` lowest values in each row, as series x keep x parameters."""
    best = np.argsort(values, axis=1)[:, :keep]
    return np.stack([x[best] for x in of], axis=2)


# ---------------------------------------------------------------- Holt


def _holt_grid(y: np.ndarray, a: np.ndarray, c: np.ndarray):
    """SSE and optimal initial state for every (alpha, beta) pair of every series (a row of y).

    For fixed smoothing weights the one-step errors are linear in the
    initial level and trend, so those two are solved by least squares.
    Level and trend are kept as their factors of these two and a rest.
    """
    one, none = np.ones(a.shape), np.zeros(a.shape)
    lv, tr = [one, none, none], [none, one, none]
    sll = slb = sbb = slr = sbr = srr = 0.0
    a1, c1 = 1.0 - a, 1.0 - c
    for yt in y.T[..., None]:
        p0, p1, rest = (x + t for x, t in zip(lv, tr))
        r = yt - rest
        sll, slb, sbb = sll + p0 * p0, slb + p0 * p1, sbb + p1 * p1
        slr, sbr, srr = slr + p0 * r, sbr + p1 * r, srr + r * r
        new = [a1 * p0, a1 * p1, a1 * rest + a * yt]
        tr = [c * (x - old) + c1 * t for x, old, t in zip(new, lv, tr)]
        lv = new
    det = sll * sbb - slb * slb
    regular = det > 1e-10 * np.maximum(sll * sbb, 1e-300)
    safe = np.where(regular, det, 1.0)
    l0 = np.where(regular, (slr * sbb - sbr * slb) / safe, np.where(sll > 0, slr / np.where(sll > 0, sll, 1.0), 0.0))
    b0 = np.where(regular, (sbr * sll - slr * slb) / safe, 0.0)
    sse = srr - 2 * (l0 * slr + b0 * sbr) + l0 * l0 * sll + 2 * l0 * b0 * slb + b0 * b0 * sbb
    return np.maximum(sse, 0.0), l0, b0


def _holt_states(y, alpha, beta, l0, b0):
    lv, tr = l0, b0
    sse = 0.0
    for yt in y:
        p = lv + tr
        sse += (yt - p) ** 2
        new_lv = alpha * yt + (1 - alpha) * p
        tr = beta * (new_lv - lv) + (1 - beta) * tr
        lv = new_lv
    return lv, tr, sse


def fit_holt(y: np.ndarray) -> dict | None:
    """Least-squares additive-trend smoothing; None when y has gaps or is too short."""
    return fit_holts(np.asarray(y, dtype=float)[None])[0]


def fit_holts(ys: np.ndarray, coarse: int = 21, rounds: int = 8, keep: int = 4) -> list[dict | None]:
    """`fit_holt` for every row of ys."""
    fits: list[dict | None] = [None] * len(ys)
    usable = np.flatnonzero(np.isfinite(ys).all(axis=1)) if ys.shape[1] >= 3 else []
    if not len(usable):
        return fits
    y = ys[usable]
    grid = np.linspace(0.0, 1.0, coarse)
    a, c = (x.ravel() for x in np.meshgrid(grid, grid, indexing="ij"))
    cands = _refine(lambda p, q: _holt_grid(y, p, q)[0], _best(_holt_grid(y, a[None], c[None])[0], keep, a, c),
                    1.0 / (coarse - 1), rounds, 0.0, 1.0)
    sse, l0, b0 = _holt_grid(y, cands[..., 0], cands[..., 1])
    for i, (at, k) in enumerate(zip(usable, np.argmin(sse, axis=1))):
        alpha, beta, l0k, b0k = float(cands[i, k, 0]), float(cands[i, k, 1]), float(l0[i, k]), float(b0[i, k])
        level, trend, sse_k = _holt_states(y[i].tolist(), alpha, beta, l0k, b0k)
        fits[at] = {"alpha": alpha, "beta": beta, "l0": l0k, "b0": b0k, "sse": float(sse_k), "level": level, "trend": trend}
    return fits


def holt_forecast(fit: dict, h: int) -> np.ndarray:
    return fit["level"] + np.arange(1, h + 1) * fit["trend"]


# ---------------------------------------------------------------- ARIMA(1,1,1)


def _arma_objective(x: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """-2 log likelihood (up to a constant) of ARMA(1,1) without mean, sigma^2 concentrated out, for every row of x.

    One-step predictions come from the innovations recursion: start with
    p = 0 and r = (1 + 2 phi theta + theta^2) / (1 - phi^2); for each x,
    e = x - p, S += e^2 / r, L += ln r, p = phi x + theta e / r,
    r = 1 + theta^2 - theta^2 / r. The objective is m ln(S / m) + L.
    """
    m = x.shape[-1]
    p = np.zeros_like(phi)
    r = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    s = np.zeros_like(phi)
    lsum = np.zeros_like(phi)
    t2 = theta * theta
    for xt in x.T[..., None]:
        e = xt - p
        s = s + e * e / r
        lsum += np.log(r)
        p = phi * xt + theta * e / r
        r = 1.0 + t2 - t2 / r
    with np.errstate(divide="ignore"):
        obj = m * np.log(s / m) + lsum
    return obj, p, s, lsum


BOUND = 0.999


def fit_arima(y: np.ndarray) -> dict | None:
    """Exact maximum likelihood ARIMA(1,1,1) without constant; None when it has no maximum."""
    return fit_arimas(np.asarray(y, dtype=float)[None])[0]


def fit_arimas(ys: np.ndarray, coarse: int = 40, rounds: int = 8, keep: int = 5) -> list[dict | None]:
    """`fit_arima` for every row of ys."""
    fits: list[dict | None] = [None] * len(ys)
    usable = np.flatnonzero(np.isfinite(ys).all(axis=1) & (np.diff(ys) != 0).any(axis=1)) if ys.shape[1] >= 3 else []
    if not len(usable):
        return fits
    x = np.diff(ys[usable])

    def objective(phi, theta):
        return _arma_objective(x, phi, theta)[0]

    grid = np.linspace(-0.98, 0.98, coarse)
    phi, theta = (v.ravel() for v in np.meshgrid(grid, grid, indexing="ij"))
    obj = objective(phi[None], theta[None])
    obj = np.where(np.isfinite(obj), obj, np.inf)
    cands = _refine(objective, _best(obj, keep, phi, theta), grid[1] - grid[0], rounds, -BOUND, BOUND)
    last, nxt, s, _ = _arma_objective(x, cands[..., 0], cands[..., 1])
    last = np.where(np.isfinite(last), last, np.inf)
    for i, (at, k) in enumerate(zip(usable, np.argmin(last, axis=1))):
        own = x[i:i + 1]
        if not np.isfinite(obj[i]).any() or not np.isfinite(last[i, k]) or _grows_beyond_bound(
                lambda p, t: _arma_objective(own, p[None], t[None])[0], cands[i, k], last[i, k]):
            continue
        fits[at] = {"ar": float(cands[i, k, 0]), "ma": float(cands[i, k, 1]), "sigma2": float(s[i, k] / x.shape[1]),
                    "objective": float(last[i, k]), "next_diff": float(nxt[i, k]), "last": float(ys[at, -1])}
    return fits


def _grows_beyond_bound(objective, best: np.ndarray, value: float) -> bool:
    """Whether the likelihood keeps growing towards parameters of size one, as for a straight line.

    A likelihood that merely flattens out there has its maximum at the bound.
    """
    at_bound = np.abs(best) >= BOUND - 1e-6
    if not at_bound.any():
        return False
    nearer = np.where(at_bound, np.sign(best) * (1 - (1 - BOUND) / 100), best)
    phi = np.array([nearer[0], best[0], nearer[0]])
    theta = np.array([best[1], nearer[1], nearer[1]])
    return bool(np.min(objective(phi, theta)) < value - 1)


def arima_forecast(fit: dict, h: int) -> np.ndarray:
    diffs = fit["next_diff"] * fit["ar"] ** np.arange(h)
    return fit["last"] + np.cumsum(diffs)


def arima_terms(y: np.ndarray, phi: float, theta: float):
    """S, L and the next predicted difference for fixed parameters."""
    x = np.diff(np.asarray(y, dtype=float))
    _, p, s, lsum = _arma_objective(x[None], np.array([[phi]]), np.array([[theta]]))
    return float(s[0, 0]), float(lsum[0, 0]), float(p[0, 0])


# ---------------------------------------------------------------- forest


def stable_seed(seed: int, *keys: str) -> int:
    """A seed that depends only on the user's seed and the series key."""
    return zlib.crc32("|".join([str(seed), *keys]).encode("utf-8"))


def forest_predict(X: np.ndarray, y: np.ndarray, X_new: np.ndarray, n_trees: int = 200,
                   depth: int = 4, seed: int = 42) -> np.ndarray:
    """Mean prediction of bootstrapped squared-error regression trees."""
    X, y, X_new = (np.asarray(a, dtype=float)[None] for a in (X, y, X_new))
    return forest_predictions(X, y, X_new, [seed], n_trees, depth)[0]


GROWN_TOGETHER = 16


def forest_predict_all(cases: list[tuple], n_trees: int = 200, depth: int = 4) -> list[np.ndarray]:
    """`forest_predict` for every (X, y, X_new, seed); those with as many rows are grown together."""
    found: list[np.ndarray] = [np.empty(0)] * len(cases)
    alike: dict[tuple[int, int], list[int]] = {}
    for i, (_, y, X_new, _) in enumerate(cases):
        alike.setdefault((len(y), len(X_new)), []).append(i)
    for own in alike.values():
        for start in range(0, len(own), GROWN_TOGETHER):
            part = own[start:start + GROWN_TOGETHER]
            X, y, X_new, seeds = zip(*(cases[i] for i in part))
            for i, values in zip(part, forest_predictions(np.stack(X), np.stack(y), np.stack(X_new), seeds, n_trees, depth)):
                found[i] = values
    return found


def forest_predictions(X: np.ndarray, y: np.ndarray, X_new: np.ndarray, seeds: Sequence[int], n_trees: int = 200,
                       depth: int = 4) -> np.ndarray:
    """`forest_predict` for many series at once: X is series x rows x features, y series x rows.

    All trees of all series grow together level by level, a column each. The rows of a
    column are sorted by node and feature, so that one running sum, which
    starts anew with every node, gives the gain of every split.
    """
    s, n, f = X.shape
    draws = np.stack([np.random.default_rng(seed).integers(0, n, size=(n_trees, n)) for seed in seeds])
    columns = s * n_trees
    at, series = np.arange(columns), np.repeat(np.arange(s), n_trees)
    w = np.bincount((draws.reshape(columns, n) + at[:, None] * n).ravel(), minlength=columns * n).reshape(columns, n).astype(float).T
    bits = n.bit_length()
    features = [_sorted_feature(X[:, :, j], y, w, series) for j in range(f)]
    node = np.zeros((n, columns), dtype=np.int64)
    node_new = np.zeros((X_new.shape[1], columns), dtype=np.int64)
    for level in range(depth):
        k_nodes = 2 ** level
        best_gain = np.zeros(k_nodes * columns)
        best_feat = np.full(k_nodes * columns, -1)
        best_thr = np.zeros(k_nodes * columns)
        for j, (rank, values, group, middle) in enumerate(features):
            if not group.any():  # the same value everywhere
                continue
            key = np.sort((node << bits | rank).astype(np.int32), axis=0)
            own, place = key >> bits, (key & ((1 << bits) - 1)) * columns + at
            same = own[1:] == own[:-1]
            gain = _split_gains(np.stack([np.take(v, place) for v in values]), same)
            groups = np.take(group, place)
            gain[:-1][same & (groups[1:] == groups[:-1])] = -np.inf  # equal values stay together
            for i in range(1, n):  # the best so far of each node, the first of equals
                kept = same[i - 1] & (gain[i - 1] >= gain[i])
                gain[i] = np.where(kept, gain[i - 1], gain[i])
                place[i] = np.where(kept, place[i - 1], place[i])
            last = np.flatnonzero(np.concatenate([~same, np.ones((1, columns), dtype=bool)]))
            slot, g, thr = np.take(own, last) * columns + last % columns, np.take(gain, last), np.take(middle, np.take(place, last))
            better = g > best_gain[slot] + 1e-12
            slot = slot[better]
            best_gain[slot], best_feat[slot], best_thr[slot] = g[better], j, thr[better]

        def below(rows: np.ndarray, node: np.ndarray) -> np.ndarray:
            slot = node * columns + at
            feat = best_feat[slot]
            value = np.take(rows, (series * rows.shape[1] + np.arange(rows.shape[1])[:, None]) * f + np.maximum(feat, 0))
            return 2 * node + ((feat >= 0) & (value > best_thr[slot]))

        node, node_new = below(X, node), below(X_new, node_new)
    node, node_new, w = (np.ascontiguousarray(a.T).reshape(s, n_trees, -1) for a in (node, node_new, w))
    return np.stack([_leaf_means(*of) for of in zip(node, node_new, w, y)])


def _sorted_feature(x: np.ndarray, y: np.ndarray, w: np.ndarray, series: np.ndarray):
    """One feature of all series in ascending order, a column for each tree.

    Returns each row's rank, and by rank the weights with their first and second moments of
    y, the number of the run of equal values, and the middle between this run and the next.
    """
    order = np.argsort(x, axis=1, kind="stable")
    xs, ys = (np.take_along_axis(a, order, axis=1) for a in (x, y))
    group = np.concatenate([np.zeros((len(x), 1), dtype=np.int64), np.cumsum(np.diff(xs, axis=1) > 0, axis=1)], axis=1)
    middle = np.zeros(x.shape)
    for i in range(x.shape[1] - 2, -1, -1):
        middle[:, i] = np.where(group[:, i] < group[:, i + 1], (xs[:, i] + xs[:, i + 1]) / 2.0, middle[:, i + 1])
    weight = np.take_along_axis(w, order.T[:, series], axis=0)
    first = weight * ys.T[:, series]
    rank = np.argsort(order, axis=1)
    return (rank.T[:, series], np.stack([weight, first, first * ys.T[:, series]]), *(a.T[:, series] for a in (group, middle)))


def _split_gains(values: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Drop in squared error for a split after each row; `same` tells whether the next row is in the same node."""
    running = values
    for i in range(1, values.shape[1]):
        running[:, i] += running[:, i - 1] * same[i - 1]
    total = running.copy()
    for i in range(values.shape[1] - 2, -1, -1):
        total[:, i] = np.where(same[i], total[:, i + 1], total[:, i])
    (cw, cwy, cwy2), (tw, twy, twy2) = running, total
    rw = tw - cw
    with np.errstate(divide="ignore", invalid="ignore"):
        parent = twy2 - np.where(tw > 0, twy * twy / tw, 0.0)
        gain = parent - (cwy2 - cwy * cwy / cw) - ((twy2 - cwy2) - (twy - cwy) ** 2 / rw)
    return np.where((cw > 0) & (rw > 0), gain, -np.inf)


def _leaf_means(node: np.ndarray, node_new: np.ndarray, w: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The mean over all trees of the mean of y in the leaf that each new row falls into."""
    alike = node_new[:, :, None] == node[:, None, :]
    lw = (alike * w[:, None, :]).sum(axis=2)
    lwy = (alike * (w * y)[:, None, :]).sum(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nanmean(np.where(lw > 0, lwy / lw, np.nan), axis=0)
