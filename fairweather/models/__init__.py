"""Models for climate clustering, temperature cycles, UV imputation and place classification."""
