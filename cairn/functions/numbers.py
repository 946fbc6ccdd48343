"""Column expressions that parse numbers, money, rates and areas from text.

Each helper takes a column name and returns one parsed SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import ident, is_marker_sql, lit_sql, trim_printable_sql

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
WITHOUT_FRACTION = r"^(-?[0-9]+)\.0+$"

# Number words accepted for bedroom counts.
NUMBER_WORDS = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6}


def _exact_sql(s: str) -> str:
    """A plain signed decimal string as an exact wide decimal, else NULL.

    ``s`` is named once, so that nested parsers do not repeat its work.
    """
    return f"try_cast(regexp_extract({s}, {lit_sql(PLAIN_DECIMAL)}, 0) AS DECIMAL(38,10))"


def _digits_sql(s: str) -> str:
    return f"regexp_replace({s}, {lit_sql(r'[^0-9.\-]')}, '')"


def plain_decimal_sql(x: str, scale: int = 4, precision: int = 18) -> str:
    return (f"CASE WHEN NOT {is_marker_sql(x)} THEN "
            f"try_cast(round({_exact_sql(_digits_sql(x))}, {scale}) AS DECIMAL({precision},{scale})) END")


def plain_decimal(c: str, scale: int = 4, precision: int = 18) -> Column:
    """Keep digits, '.' and '-'; the rest must be a plain signed decimal.

    Markers and NULL give NULL. The value is rounded half up to ``scale``.
    """
    return F.expr(plain_decimal_sql(ident(c), scale, precision))


def whole_number(c: str, words: dict[str, int] | None = None) -> Column:
    """``plain_decimal`` that must have no fraction ('3.0' is 3, '3.5' is NULL).

    ``words`` optionally maps number words (any case) to values.
    """
    x = ident(c)
    value = f"try_cast(regexp_extract(CAST({plain_decimal_sql(x)} AS STRING), {lit_sql(WITHOUT_FRACTION)}, 1) AS BIGINT)"
    if words:
        cases = " ".join(f"WHEN {lit_sql(k)} THEN {v}" for k, v in words.items())
        word = f"CASE lower(trim({x})) {cases} END"
        value = f"coalesce({value}, CAST({word} AS BIGINT))"
    return F.expr(value)


def display_price(c: str, multipliers: bool = True) -> Column:
    """Display prices such as '$1.25M', '$780k', 'Offers Over $900,000'.

    'poa' and 'contact' give NULL; with ``multipliers`` an 'm' or 'k' after
    the number multiplies by a million or a thousand. 2 places, half up.
    """
    x = ident(c)
    low = f"lower({x})"
    exact = _exact_sql(_digits_sql(low))
    factor = "1"
    if multipliers:
        factor = (f"CASE WHEN {low} RLIKE {lit_sql(r'[0-9]+(\.[0-9]+)?\s*m')} THEN 1000000 "
                  f"WHEN {low} RLIKE {lit_sql(r'[0-9]+(\.[0-9]+)?\s*k')} THEN 1000 ELSE 1 END")
    ok = f"NOT {is_marker_sql(x)} AND NOT contains({low}, 'poa') AND NOT contains({low}, 'contact')"
    return F.expr(f"CASE WHEN {ok} THEN try_cast(round(({exact}) * {factor}, 2) AS DECIMAL(14,2)) END")


def area_sqm(c: str, max_value: float = 10_000_000) -> Column:
    """Land sizes with units ('650m2', '0.065 ha', '0.5 hectare') in square metres."""
    x = ident(c)
    low = f"lower({x})"
    no_unit = f"regexp_replace({low}, {lit_sql(r'\s*(hectares|hectare|sq m|sqm|m2|ha)\s*')}, '')"
    exact = _exact_sql(_digits_sql(no_unit))
    value = f"(CASE WHEN contains({low}, 'ha') OR contains({low}, 'hectare') THEN ({exact}) * 10000 ELSE {exact} END)"
    return F.expr(f"CASE WHEN NOT {is_marker_sql(x)} AND {value} BETWEEN 0 AND {max_value} "
                  f"THEN try_cast(round({value}, 2) AS DECIMAL(14,2)) END")


def money(c: str, scale: int = 2) -> Column:
    """Money written as '$1,234.50', 'AUD 99.00' or bare: 2 places half up."""
    stripped = f"regexp_replace({ident(c)}, {lit_sql(r'(?i)\$|aud|,|\s')}, '')"
    return F.expr(f"try_cast(round({_exact_sql(stripped)}, {scale}) AS DECIMAL(14,{scale}))")


def rate_fraction(c: str) -> Column:
    """'22%', '22' and '0.22' all give 0.22; a value with '%' or above 1 is a percent.

    Surrounding whitespace and non-printable characters are ignored.
    """
    x = trim_printable_sql(ident(c))
    stripped = f"regexp_replace({x}, {lit_sql(r'[%\s]')}, '')"
    exact = _exact_sql(stripped)
    return F.expr(f"try_cast(round(CASE WHEN contains({x}, '%') OR ({exact}) > 1 THEN ({exact}) / 100 "
                  f"ELSE {exact} END, 4) AS DECIMAL(6,4))")


def trimmed_decimal(c: str, scale: int = 4, precision: int = 12) -> Column:
    """A plain decimal with surrounding spaces allowed, else NULL."""
    return F.expr(f"try_cast(round({_exact_sql(f'trim({ident(c)})')}, {scale}) AS DECIMAL({precision},{scale}))")
