"""Single-machine reference implementations of the models, written for clarity rather than speed."""

import numpy as np
import pandas as pd


def distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sqrt(((candidates - query) ** 2).sum(axis=1)) for query in queries]
    )


def knn_majority_vote(
    distance_matrix: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return each row's majority label among its k nearest neighbours, including ties but not infinite distances."""
    classes = np.unique(labels)
    kth_distance = np.sort(distance_matrix, axis=1)[:, [min(k, len(labels)) - 1]]
    is_neighbour = np.isfinite(distance_matrix) & (
        distance_matrix <= kth_distance + 1e-9
    )
    return classes[
        np.argmax(
            [is_neighbour[:, labels == label].sum(axis=1) for label in classes], axis=0
        )
    ]


def knn_fold_accuracy(
    points: np.ndarray, labels: np.ndarray, folds: np.ndarray, k_values
) -> dict:
    masked_distances = np.where(
        folds[:, None] == folds, np.inf, distances(points, points)
    )
    return {
        k: pd.Series(knn_majority_vote(masked_distances, labels, k) == labels)
        .groupby(folds)
        .mean()
        .mean()
        for k in k_values
    }


def select_best_param(accuracy: dict):
    return max(accuracy, key=lambda param: (round(accuracy[param], 12), param))


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, iterations: int = 20
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(iterations):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        clusters = [points[assignments == index] for index in range(len(centroids))]
        new_centroids = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        )
        if (new_centroids == centroids).all():
            break
        centroids = new_centroids
    return centroids, assignments


def within_ss(points: np.ndarray, assignments: np.ndarray) -> float:
    return float(
        (
            (
                points
                - pd.DataFrame(points).groupby(assignments).transform("mean").to_numpy()
            )
            ** 2
        ).sum()
    )


def best_within_ss(points: np.ndarray, k: int, starts: int) -> float:
    rng = np.random.default_rng(0)
    runs = (
        lloyd_kmeans(points, rng.choice(points, k, replace=False))[1]
        for _ in range(starts)
    )
    return min(within_ss(points, assignments) for assignments in runs)


def best_within_ss_deduplicated(
    points: np.ndarray, k: int, starts: int, iterations: int = 20
) -> float:
    """Like `best_within_ss`, but deduplicates rows and weights them by count, so many restarts on large inputs are fast."""
    rng, best_wss = np.random.default_rng(0), np.inf
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    for _ in range(starts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(iterations):
            assignments = (
                ((unique_points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            weights = (assignments == np.arange(k)[:, None]) * counts
            sizes = weights.sum(axis=1, keepdims=True)
            previous_centroids = centroids
            centroids = np.where(
                sizes > 0, weights @ unique_points / sizes.clip(1), centroids
            )
            if (previous_centroids == centroids).all():
                break
        best_wss = min(
            best_wss,
            counts @ ((unique_points - centroids[assignments]) ** 2).sum(axis=1),
        )
    return best_wss


def bayes_posterior(
    features: pd.DataFrame, labels: pd.Series, is_train: pd.Series, gaussian_features=()
) -> pd.Series:
    joint = {}
    for label in (False, True):
        class_rows = features[is_train & (labels == label)]
        joint[label] = len(class_rows) / is_train.sum()
        for name, column in features.items():
            if name in gaussian_features:
                z = (column - class_rows[name].mean()) / class_rows[name].std()
                likelihood = np.exp(-z * z / 2) / class_rows[name].std()
            else:
                likelihood = column.map(
                    class_rows[name].value_counts(normalize=True)
                ).fillna(0.001)
            joint[label] = joint[label] * likelihood.where(column.notna(), 1)
    return joint[True] / (joint[True] + joint[False])


def youden_threshold(scores: np.ndarray, actual: np.ndarray) -> float:
    unique_scores = np.unique(scores)

    def youden_objective(threshold: float) -> int:
        predicted = scores >= threshold
        return (predicted & actual).sum() * (~actual).sum() + (
            ~predicted & ~actual
        ).sum() * actual.sum()

    return max(
        (unique_scores[1:] + unique_scores[:-1]) / 2, key=youden_objective, default=0.5
    )


def quantile_bins(values: pd.Series, bins: int) -> pd.Series:
    edges = np.unique(values.quantile(np.arange(1, bins) / bins).round(9))
    bin_numbers = 1 + np.searchsorted(edges[edges > values.min()], values)
    return pd.Series(bin_numbers, values.index).where(values.notna())


def add_intercept(predictors: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(predictors)), predictors.to_numpy(float)])


def least_squares(
    predictors: pd.DataFrame, target: pd.Series
) -> tuple[np.ndarray, float]:
    """Return the coefficients (intercept first) and the residual sum of squares."""
    design = add_intercept(predictors)
    coefficients = np.linalg.lstsq(design, target.to_numpy(float))[0]
    return coefficients, float(((target - design @ coefficients) ** 2).sum())


def standard_errors(predictors: pd.DataFrame, rss: float) -> np.ndarray:
    design = add_intercept(predictors)
    return np.sqrt(
        np.linalg.inv(design.T @ design).diagonal()
        * rss
        / (len(design) - design.shape[1])
    )


def variance_inflation_factors(predictors: pd.DataFrame) -> pd.Series:
    def compute_vif(column: pd.Series) -> float:
        return (
            column.var(ddof=0)
            * len(column)
            / least_squares(predictors.drop(columns=column.name), column)[1]
        )

    return predictors.apply(compute_vif)


def sine_weights(layer_sizes: list[int]) -> list[np.ndarray]:
    """Return a deterministic weight matrix per layer, with one row per unit and the bias in the first column."""
    return [
        np.sin(
            layer
            + np.outer(
                np.arange(1, layer_sizes[layer] + 1),
                np.arange(1, layer_sizes[layer - 1] + 2),
            )
        )
        / 2
        for layer in range(1, len(layer_sizes))
    ]


def sigmoid_descent_errors(
    x, targets, weights, learning_rate: float, momentum: float, iterations: int
) -> list:
    """Train a one-hidden-layer sigmoid network by full-batch gradient descent and return the loss per iteration."""
    hidden_weights, output_weights = weights
    velocities, losses = [0, 0], []
    x = np.column_stack([np.ones(len(x)), x])
    for _ in range(iterations):
        hidden = np.column_stack(
            [np.ones(len(x)), 1 / (1 + np.exp(-x @ hidden_weights.T))]
        )
        outputs = 1 / (1 + np.exp(-hidden @ output_weights.T))
        losses.append(((targets - outputs) ** 2).sum() / (2 * len(x)))
        output_delta = (outputs - targets) * outputs * (1 - outputs) / len(x)
        hidden_delta = (output_delta @ output_weights * hidden * (1 - hidden))[:, 1:]
        gradients = hidden_delta.T @ x, output_delta.T @ hidden
        velocities = [
            momentum * velocity - learning_rate * gradient
            for velocity, gradient in zip(velocities, gradients)
        ]
        hidden_weights = hidden_weights + velocities[0]
        output_weights = output_weights + velocities[1]
    return losses
