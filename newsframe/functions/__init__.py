"""Column expressions shared by the operators (markup, words, keys, dates)."""
