"""Missing value imputation, from per-column statistics to per-column models."""
