"""Column expressions for object store paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"


def relative_path(path: Column, prefix: Column) -> Column:
    """Strip `prefix` from a path that starts with it."""
    return F.substr(path, F.length(prefix) + 1)


def first_folder(path: Column) -> Column:
    """Return the first directory of a relative path, or null for a top-level file."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def is_file(path: Column) -> Column:
    """Check that a path is a file rather than an object store directory marker, whose key ends in a slash."""
    return ~path.endswith("/")


def is_hidden(path: Column) -> Column:
    """Check whether any segment of a relative path starts with `_` or `.`, as markers and partial uploads do."""
    return path.rlike(HIDDEN_PATH_PATTERN)


def source_id(source_path: Column) -> Column:
    """Identify a source by the hex SHA-256 of its path."""
    return F.sha2(source_path, 256)


def checkpoint_name(source_path: Column) -> Column:
    """Return the name of a source's checkpoint document."""
    return F.concat(source_id(source_path), F.lit(".json"))


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes in a URI path or partition directory name, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
