"""Directed graph pipelines over adjacency list text files: edge lists, distances and shortest paths."""
