"""Feature encoding, MLlib regressors, evaluation and tree attributions."""
