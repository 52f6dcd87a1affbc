"""DuckDB expression builders for the ``sql`` modules. Timestamps are represented as naive UTC."""

from gridtide.functions.market import REGIME_EDGES, REGIME_LABELS


def to_utc(ts: str) -> str:
    """Convert a timestamp with time zone to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({ts}))"


def to_market_time(ts: str) -> str:
    """Convert a UTC timestamp to market local time (UTC+3)."""
    return f"({ts} + INTERVAL 3 HOUR)"


def to_berlin_time(ts: str) -> str:
    """Convert a UTC timestamp to Berlin local time."""
    return f"timezone('Europe/Berlin', timezone('UTC', {ts}))"


def number(text: str) -> str:
    """Parse a string as a finite double; null if invalid."""
    regex = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{regex}') AND isfinite({value}) THEN {value} END"


def parse_timestamp_strict(text: str, fmt: str) -> str:
    """Parse a timestamp; null unless it round-trips to the same string."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = ({text}) THEN {parsed} END"


def count_where(condition: str) -> str:
    """Count the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def percent_where(condition: str) -> str:
    """Compute the percentage of rows matching a condition."""
    return f"100 * {count_where(condition)} / count(*)"


def correlation(a: str, b: str) -> str:
    """Compute Pearson's r; null if either column is constant."""
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def percent_change(value: str, previous: str) -> str:
    """Compute the percent change from ``previous``; null if ``previous`` is 0."""
    return f"100 * ({value} / nullif({previous}, 0) - 1)"


def regime_number(price: str) -> str:
    """Bucket a price into a regime by counting the bin edges below it."""
    n_edges_below = (
        f"len(list_filter({REGIME_EDGES}, lambda edge: edge < round({price}, 9)))"
    )
    return f"CAST(nullif(nullif({n_edges_below}, 0), {len(REGIME_EDGES)}) AS INTEGER)"


def regime_label(regime: str) -> str:
    """Map a regime number to its label."""
    return f"{REGIME_LABELS}[{regime}]"
