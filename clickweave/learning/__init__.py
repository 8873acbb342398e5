"""Statistical and ML models: purchase propensity, client segmentation, spend response, forecasting and media mix."""


class ConvergenceError(RuntimeError):
    """Raised when a model fit fails to converge, making its result unreliable."""
