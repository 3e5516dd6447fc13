"""K-means clustering of places and accounts, and cluster quality evaluation."""
