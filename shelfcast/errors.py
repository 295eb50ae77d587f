"""Exceptions for job failures caused by invalid input rather than by Spark."""


class InputError(ValueError):
    """A job's input is invalid; the message gives the reason."""


class MissingColumnsError(InputError):
    """A sales file is missing required columns."""


class MalformedRecordsError(InputError):
    """Records in a sales file do not match its header, which would cause data loss."""


class UnclosedQuoteError(MalformedRecordsError):
    """A quoted field in a sales file is unterminated or closed too late, spanning other records."""


class NoValidRowsError(InputError):
    """All sales rows were dropped during cleaning."""

    def __init__(self, header: str, n_lines: int) -> None:
        hint = (
            " Other spellings can be allowed with --date-formats."
            if header == "Date"
            else ""
        )
        super().__init__(
            f"No usable line: {header} is missing or unreadable in {n_lines:,}.{hint}"
        )


class NoTrainingRowsError(InputError):
    """The history is too short to fit a model."""

    def __init__(self) -> None:
        super().__init__(
            "No training rows: a series yields one feature row for each observed month from its "
            "13th on, and validation needs at least one of them before the holdout."
        )


class ModelTooLargeError(InputError):
    """The model would exceed task memory with the given settings and row count."""


class OutputConflictError(InputError):
    """The output would overwrite files not written by a previous run of the same job."""


class IncompleteRunError(InputError):
    """An output directory does not contain all tables from a single completed run."""
