"""Column expressions shared by the operators (paths, text decoding, CSV tokens)."""
