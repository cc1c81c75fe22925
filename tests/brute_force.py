"""Plain single-machine versions of the learning algorithms, written for clarity, to test the real ones against."""

import numpy as np


def find_nearest_neighbours(query, donors, ids, k):
    """The rows of the k nearest donors, over the coordinates that both have; ties go to the lower id."""
    squares = (donors - query) ** 2
    n_shared = (~np.isnan(squares)).sum(axis=1)
    distance = np.sqrt(
        len(query) / np.maximum(n_shared, 1) * np.nansum(squares, axis=1)
    ).round(6)
    order = np.lexsort((ids, distance))
    return order[n_shared[order] > 0][:k]


def knn_impute(train, ids, rows, k):
    """Each gap as the mean of the nearest training rows that have the value."""
    filled = rows.copy()
    for row, column in zip(*np.nonzero(np.isnan(rows))):
        has_it = ~np.isnan(train[:, column])
        if has_it.any():
            filled[row, column] = train[has_it][
                find_nearest_neighbours(rows[row], train[has_it], ids[has_it], k),
                column,
            ].mean()
    return filled


def predict_bayesian_ridge(inputs, outputs, wanted):
    """Predictions of a ridge regression whose two precisions are re-estimated from the evidence."""
    x = inputs - inputs.mean(axis=0)
    y = outputs - outputs.mean()
    eigenvalues = np.linalg.svd(x, compute_uv=False) ** 2

    def solve(noise, prior):
        return np.linalg.solve(x.T @ x + prior / noise * np.eye(x.shape[1]), x.T @ y)

    noise, prior, previous = 1 / y.var(), 1.0, np.inf
    for _ in range(300):
        weights = solve(noise, prior)
        determined = (noise * eigenvalues / (prior + noise * eigenvalues)).sum()
        prior = (determined + 2e-6) / (weights @ weights + 2e-6)
        noise = (len(y) - determined + 2e-6) / (((y - x @ weights) ** 2).sum() + 2e-6)
        if np.abs(weights - previous).sum() < 1e-3:
            break
        previous = weights
    return outputs.mean() + (wanted - inputs.mean(axis=0)) @ solve(noise, prior)


def iterative_impute(rows, n_train, predict, max_rounds, tolerance):
    """Fill round after round, learning from the first ``n_train`` rows. Also returns each round's largest change."""
    gaps = np.isnan(rows)
    filled = np.where(gaps, np.nanmean(rows[:n_train], axis=0), rows)
    changes = []
    for _ in range(max_rounds):
        before = filled.copy()
        for column in np.argsort(gaps[:n_train].sum(axis=0), kind="stable"):
            known = np.flatnonzero(~gaps[:n_train, column])
            others = np.delete(filled, column, axis=1)
            if gaps[:, column].any():
                filled[gaps[:, column], column] = predict(
                    others[known], rows[known, column], others[gaps[:, column]]
                )
        changes.append(np.abs(filled - before)[:n_train].max())
        if changes[-1] < tolerance * np.nanmax(np.abs(rows[:n_train])):
            break
    return filled, changes


def fit_tree(features, residual, curvature, depth, min_split=2, min_leaf=1):
    """Each row's leaf value in the greedy tree that tries every cut of every feature."""
    best_gain, best_side = 0, None
    for column in features.T if depth and len(features) >= min_split else []:
        for value in np.unique(column)[:-1]:
            sides = column <= value, column > value
            if min(curvature[side].sum() for side in sides) >= min_leaf:
                gain = sum(
                    residual[side].sum() ** 2 / curvature[side].sum() for side in sides
                )
                if gain > best_gain * (1 + 1e-12):
                    best_gain, best_side = gain, sides[0]
    values = np.full(len(features), residual.sum() / curvature.sum())
    for side in [] if best_side is None else [best_side, ~best_side]:
        values[side] = fit_tree(
            features[side],
            residual[side],
            curvature[side],
            depth - 1,
            min_split,
            min_leaf,
        )
    return values


def build_greedy_tree(
    features, labels, max_depth, min_split, min_leaf, number=1, depth=0
):
    """The number, depth, rows, mean, feature and threshold of each node of the tree that tries every cut."""
    cuts = []
    if len(labels) >= min_split and labels.min() < labels.max() and depth != max_depth:
        for feature, column in enumerate(features.T):
            values = np.unique(column)
            for threshold in (values[:-1] + values[1:]) / 2:
                sides = labels[column <= threshold], labels[column > threshold]
                if min(map(len, sides)) >= min_leaf:
                    cuts.append(
                        (
                            sum(len(side) * side.var() for side in sides),
                            feature,
                            float(threshold),
                        )
                    )
    bar = min(cuts, default=[0])[0] + 1e-9 * len(labels) * labels.var()
    feature, threshold = next((cut[1:] for cut in cuts if cut[0] < bar), (None, None))
    yield number, depth, len(labels), float(labels.mean()), feature, threshold
    for child in () if feature is None else (0, 1):
        own = (features[:, feature] > threshold) == child
        limits = (max_depth, min_split, min_leaf)
        yield from build_greedy_tree(
            features[own], labels[own], *limits, 2 * number + child, depth + 1
        )


def fit_gradient_boosting(features, labels, n_rounds, rate, depth, binary):
    """The fitted values, or probabilities, of textbook gradient boosting."""

    def output(margin):
        return 1 / (1 + np.exp(-margin)) if binary else margin

    margin = np.full(
        len(labels),
        np.log(labels.mean() / (1 - labels.mean())) if binary else labels.mean(),
    )
    for _ in range(n_rounds):
        fitted = output(margin)
        curvature = fitted * (1 - fitted) if binary else np.ones(len(labels))
        margin = margin + rate * fit_tree(features, labels - fitted, curvature, depth)
    return output(margin)
