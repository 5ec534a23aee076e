"""Brute-force reference models that share no code or optimizations with the library."""

import numpy as np

COEFFICIENT_GRID = np.arange(-9, 10) / 10


def _arma_covariance(phi, theta, size):
    lags = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
    lag1_covariance = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    variance = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    return np.where(
        lags == 0, variance, lag1_covariance * phi ** np.maximum(lags - 1, 0)
    )


def arima_loglik(values, phi, theta):
    """Compute the Gaussian log-likelihood of the differences from their full covariance matrix."""
    diffs = np.diff(values)
    n = len(diffs)
    covariance = _arma_covariance(phi, theta, n)
    variance = diffs @ np.linalg.solve(covariance, diffs) / n
    return (
        -(n * (np.log(2 * np.pi * variance) + 1) + np.linalg.slogdet(covariance)[1]) / 2
    )


def best_arima_loglik(values, grid=COEFFICIENT_GRID):
    return max(arima_loglik(values, phi, theta) for phi in grid for theta in grid)


def forecast_arima(values, phi, theta, steps):
    """Return the conditional mean of the next `steps` values given all observed differences."""
    diffs = np.diff(values)
    n = len(diffs)
    covariance = _arma_covariance(phi, theta, n + steps)
    forecast_diffs = covariance[n:, :n] @ np.linalg.solve(covariance[:n, :n], diffs)
    return values[-1] + np.cumsum(forecast_diffs)


def run_holt(values, alpha, beta, level, trend, steps=0):
    """Run Holt's linear method and return the one-step-ahead errors and the forecasts."""
    errors = []
    for value in values:
        errors.append(value - (level + trend))
        new_level = alpha * value + (1 - alpha) * (level + trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
    return np.array(errors), level + trend * np.arange(1, steps + 1)


def best_holt_sse(values, divisions=10):
    def min_sse(alpha, beta):
        errors = run_holt(values, alpha, beta, 0.0, 0.0)[0]
        zeros = np.zeros(len(values))
        design = np.column_stack(
            [run_holt(zeros, alpha, beta, *unit)[0] for unit in np.eye(2)]
        )
        initial_state = np.linalg.lstsq(design, -errors)[0]
        return (run_holt(values, alpha, beta, *initial_state)[0] ** 2).sum()

    grid = np.linspace(0, 1, divisions + 1)
    return min(min_sse(alpha, beta) for alpha in grid for beta in grid if beta <= alpha)


def _predict_tree(x, y, queries, depth, rng):
    splits = []
    for feature in range(x.shape[1]) if depth and np.ptp(y) and len(queries) else ():
        levels = np.unique(x[:, feature])
        midpoints = (levels[:-1] + levels[1:]) / 2
        for threshold in np.where(midpoints < levels[1:], midpoints, levels[:-1]):
            left = x[:, feature] <= threshold
            sse = sum(
                ((child_y - child_y.mean()) ** 2).sum()
                for child_y in (y[left], y[~left])
            )
            splits.append((sse, feature, threshold))
    predictions = np.full(len(queries), y.mean())
    if splits:
        sse_cutoff = min(splits)[0] + 1e-10 * y.var() * len(y)
        best_splits = [split for split in splits if split[0] <= sse_cutoff]
        _, feature, threshold = best_splits[rng.integers(len(best_splits))]
        for op in (np.less_equal, np.greater):
            mask = op(x[:, feature], threshold)
            query_mask = op(queries[:, feature], threshold)
            predictions[query_mask] = _predict_tree(
                x[mask], y[mask], queries[query_mask], depth - 1, rng
            )
    return predictions


def predict_forest(x, y, queries, trees, depth=4, seed=0):
    """Predict with a recursively built random forest. `x` and `queries` have one row per point."""
    rng = np.random.default_rng(seed)
    samples = rng.integers(len(y), size=(trees, len(y)))
    return np.mean(
        [_predict_tree(x[idx], y[idx], queries, depth, rng) for idx in samples], axis=0
    )


def best_kmeans_inertia(points, k, n_init=200):
    """Return the lowest inertia over `n_init` k-means runs with k-means++ initialization."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels, prev_labels = np.zeros(len(points)), None
        while not np.array_equal(labels, prev_labels):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels, prev_labels = distances.argmin(axis=1), labels
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def bootstrap_band(x, y, x_grid, resamples=20_000):
    """Return the 95% confidence band of the least-squares line, resampling with replacement."""
    idx = np.random.default_rng(0).integers(len(x), size=(resamples, len(x)))
    xs, ys = x[idx], y[idx]
    mean_x = xs.mean(axis=1, keepdims=True)
    mean_y = ys.mean(axis=1, keepdims=True)
    slopes = ((xs - mean_x) * ys).sum(axis=1) / ((xs - mean_x) ** 2).sum(axis=1)
    return np.percentile(
        mean_y + slopes[:, None] * (x_grid - mean_x), [2.5, 97.5], axis=0
    )
