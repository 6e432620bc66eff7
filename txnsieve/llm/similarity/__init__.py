"""Clustering of similar texts: LSH banding, exact verification and connected components."""
