"""Exception types that callers can handle separately."""


class TickloomError(Exception):
    """Base class for this package's exceptions."""


class ConfigurationError(TickloomError):
    """A required setting, such as the target store, is missing."""


class SourceError(TickloomError):
    """An input is unreadable or is missing required data."""


class LoadError(TickloomError):
    """A load failed; the target table is unchanged."""


class MissingTableError(LoadError):
    """The table does not exist. Loads never create their target."""


class KeyViolationError(LoadError):
    """The incoming rows contain a null or duplicate key."""


class ConvergenceError(TickloomError):
    """An iterative calculation failed to converge."""


def summarise_error(error: BaseException) -> str:
    """Return a one-line error summary, without the JVM stack trace in Spark's messages."""
    return " ".join(str(error).strip().splitlines()[:2]) or type(error).__name__
