"""Storage for data persisted between stages and between runs: the shared scratch folder and versioned tables."""
