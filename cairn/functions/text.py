"""Column expressions that standardise free text.

Each public helper returns a ``Column`` built from one Spark SQL expression
string, so a wide cleaning projection costs one JVM call per column instead of
one per expression node. The ``*_sql`` helpers return the SQL text itself so
expressions can be composed before they are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in the source extracts, compared after trimming
# spaces and ignoring case.
MISSING_MARKERS = ("", "n/a", "na", "-", "unknown", "?", "<blank>", "null", "none")

# Leading or trailing whitespace, separators and non-printable characters.
EDGE_JUNK = r"^[\s\p{Z}\p{C}]+|[\s\p{Z}\p{C}]+$"


def lit_sql(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def in_list_sql(values) -> str:
    return "(" + ", ".join(lit_sql(v) for v in values) + ")"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_marker_sql(c: str, markers=MISSING_MARKERS) -> str:
    return f"({c} IS NULL OR lower(trim({c})) IN {in_list_sql(markers)})"


def clean_text_sql(c: str, markers=MISSING_MARKERS) -> str:
    return f"CASE WHEN {is_marker_sql(c, markers)} THEN NULL ELSE trim({c}) END"


def trim_printable_sql(c: str) -> str:
    return f"regexp_replace({c}, {lit_sql(EDGE_JUNK)}, '')"


def trim_spaces(c: str) -> Column:
    """Remove leading and trailing space characters."""
    return F.expr(f"trim({ident(c)})")


def trim_printable(c: str) -> Column:
    """Remove leading and trailing whitespace and non-printable characters."""
    return F.expr(trim_printable_sql(ident(c)))


def is_marker(c: str, markers=MISSING_MARKERS) -> Column:
    """True when the value is NULL or a missing-value marker."""
    return F.expr(is_marker_sql(ident(c), markers))


def clean_text(c: str, markers=MISSING_MARKERS) -> Column:
    """Trimmed text, NULL for NULL and marker values; case is kept."""
    return F.expr(clean_text_sql(ident(c), markers))


def clean_collapsed(c: str) -> Column:
    """``clean_text`` with every inner run of whitespace collapsed to one space."""
    return F.expr(f"trim(regexp_replace({clean_text_sql(ident(c))}, {lit_sql(r'\s+')}, ' '))")


def lower_or_default(c: str, default: str) -> Column:
    """Lower-cased trimmed text; markers and NULL become ``default``."""
    x = ident(c)
    return F.expr(f"CASE WHEN {is_marker_sql(x)} THEN {lit_sql(default)} ELSE lower(trim({x})) END")


def md5_of_parts(*columns: str) -> Column:
    """Lower-case hex MD5 of the named columns joined by '|' with NULL as ''."""
    parts = ", ".join(f"coalesce(CAST({ident(c)} AS STRING), '')" for c in columns)
    return F.expr(f"md5(concat_ws('|', {parts}))")
