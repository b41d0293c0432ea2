"""Exceptions raised by hazegrid jobs."""


class SchemaError(ValueError):
    """An input column is missing or does not match its declared type."""


class DataQualityError(ValueError):
    """The data violates a constraint that downstream steps depend on."""


class LeakageError(ValueError):
    """A feature list contains the target or a feature derived directly from it."""


class BundleError(RuntimeError):
    """A saved model bundle is incomplete or corrupt."""
