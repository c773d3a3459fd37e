"""Column expressions for cells, text, vectors and scores."""
