"""Click model training, and the experiments and studies built on it."""
