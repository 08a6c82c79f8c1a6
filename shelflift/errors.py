"""Exceptions for expected job failures."""


class ShelfliftError(Exception):
    """Base class of all errors raised by this library."""


class ConfigurationError(ShelfliftError):
    """A setting or path prevents the job from running safely."""


class SchemaMismatchError(ShelfliftError):
    """A DataFrame or stored table does not match the declared schema."""


class InvalidInputError(ShelfliftError):
    """Input violates a constraint that results depend on, such as unique dimension ids."""


class TableWriteError(ShelfliftError):
    """Spark could not finish writing a table, so it must not be used downstream."""
