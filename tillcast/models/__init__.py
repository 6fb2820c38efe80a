"""Spark ML models: revenue and demand regressors, customer segments and the
repeat-purchase classifier, with their persistence and tuning."""
