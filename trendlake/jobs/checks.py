"""Post-write validation of job outputs."""


class RowCountError(RuntimeError):
    """Raised when a job's input and output row counts do not reconcile."""


def require_row_count(description: str, actual: int, expected: int) -> None:
    """Raise `RowCountError` if the actual and expected row counts differ."""
    if actual != expected:
        raise RowCountError(f"{description}: {actual} rows instead of {expected}")
