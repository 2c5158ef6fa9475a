"""Numeric SQL expressions with consistent handling of missing values and division by zero."""


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN (Spark orders NaN above infinity). Null input returns null."""
    return f"abs({value}) < double('inf')"


def finite_or(value: str, fallback: str = "NULL") -> str:
    """Cast a value to double, returning ``fallback`` if it is null, NaN or infinite."""
    return f"if({is_finite(f'double({value})')}, double({value}), {fallback})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1D / (1D + exp(-({log_odds})))"
