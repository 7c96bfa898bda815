"""Data-quality checks. Each returns its findings as a DataFrame."""


class QualityError(ValueError):
    """Raised to abort a job when its data fails a quality check."""
