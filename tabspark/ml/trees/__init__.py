"""Tree ensembles trained on binned features: gradient boosting and random forests."""
