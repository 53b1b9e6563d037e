"""Errors raised for invalid configuration, before any data is read."""


class ConfigurationError(ValueError):
    """A job, step or store has an invalid configuration."""


class MissingParameter(ConfigurationError):
    """A required parameter is missing or empty."""

    def __init__(self, name: str):
        super().__init__(f"missing parameter '{name}'")
        self.name = name
