"""Euclidean k-means that fits multiple models in shared passes over the data.

An elbow curve needs thirty fits, and a segmentation needs ten initializations. Fitting them sequentially,
as MLlib would, scans the data hundreds of times and gives results that depend on the partitioning. Here all
models share each pass, and random sampling is driven by a deterministic hash of each point.
"""

from tillworks.operators.kmeans.fitting import fit_kmeans, refine_centroids
from tillworks.operators.kmeans.model import Centroids, Clustering
from tillworks.operators.kmeans.silhouettes import mean_silhouettes, with_silhouette

__all__ = [
    "Centroids",
    "Clustering",
    "fit_kmeans",
    "mean_silhouettes",
    "refine_centroids",
    "with_silhouette",
]
