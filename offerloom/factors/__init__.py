"""Implicit-feedback matrix factorization (Hu, Koren and Volinsky, 2008): training, scoring and evaluation.

MLlib's ALS cannot warm-start from saved vectors, uses single precision and supports only 32-bit ids. Without a warm
start, a learning curve with 19 checkpoints costs 380 iterations instead of 38, and interrupted training cannot resume.
This package therefore implements the ALS iterations as DataFrame jobs.
"""
