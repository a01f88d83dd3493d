"""Safe quoting of column names and literals. Field names come from JSON, so they may contain any character."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row's arrival order in its feed. Used as a tiebreaker within a batch and never stored in the table.
ARRIVAL_COL = "_arrival"
# The data file containing an existing row. Used during a write to find the files to rewrite.
FILE_COL = "_stored_in_file"
# The index of that row within its file.
ROW_INDEX_COL = "_stored_in_row"
# A sequence number that identifies an incoming row during a write.
WINNER_NUMBER_COL = "_winner_number"


def parse_column_names(names: str | Iterable[str]) -> tuple[str, ...]:
    """Normalize an iterable or comma-separated string of column names to a tuple."""
    if isinstance(names, str):
        return tuple(name.strip() for name in names.split(",") if name.strip())
    return tuple(names)


def quote(name: str) -> str:
    """Return a name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quote, names))


def sql_literal(value: str | None) -> str:
    """Return a string as a SQL literal. Escaping the brace prevents Spark's `${...}` variable substitution."""
    return "NULL" if value is None else "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name, treating dots literally."""
    return F.col(quote(name))


def to_struct(names: Iterable[str]) -> Column:
    """Combine columns into a struct. Structs compare field by field; nulls compare equal and sort first."""
    return F.expr(f"struct({quote_identifiers(names)})")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(names: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{quote(name)} IS NULL" for name in names))


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))
