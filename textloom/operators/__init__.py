"""Operators over DataFrames: text, graph, PageRank, clustering, classification."""
