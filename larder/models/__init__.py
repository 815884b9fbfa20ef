"""Models trained on the full catalogue to impute missing values and detect unreliable ones."""
