"""Rating prediction models: sequentially fitted group effects and matrix factorization."""
