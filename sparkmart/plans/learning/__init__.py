"""Machine learning jobs that analyze the breed catalogue and impute missing values."""
