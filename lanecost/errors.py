"""Exceptions for user-actionable job failures."""


class LanecostError(Exception):
    """Base class that lets callers distinguish library errors from Spark errors."""


class MissingInputError(LanecostError):
    """A required table, report or model has not been saved."""


class UnusableDataError(LanecostError):
    """The input exists but is unsuitable for the requested job."""


class ConfigurationError(LanecostError):
    """The Spark session is missing a required setting."""


class NotConvergedError(LanecostError):
    """An iterative job reached its iteration limit before converging to the required tolerance."""
