"""Non-retryable errors caused by the input data."""


class DataError(ValueError):
    """The input is invalid for the job."""


class EmptyInputError(DataError):
    """The input is empty, or no valid rows remain after cleaning."""


class MissingColumnError(DataError):
    """A source is missing a required column."""


class ConstraintError(DataError):
    """Rows violate a unique key or not-null constraint."""


class ScriptError(DataError):
    """A statement in a SQL script failed or was rejected."""
