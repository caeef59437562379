"""Algorithms on the bipartite graph of concepts and stocks, where each membership is an edge."""
