"""Fitting, validating, saving and applying tree ensembles with Spark ML."""
