"""Tokens and n-grams of text batches as flat NumPy arrays, for operators that run Arrow functions on executors."""
