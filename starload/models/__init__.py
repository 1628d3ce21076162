"""Models for forecasting, imputation of withheld values, clustering and sector classification."""
