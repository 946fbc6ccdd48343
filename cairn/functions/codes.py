"""Column expressions for codes, flags, categories and contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import ident, in_list_sql, is_marker_sql, lit_sql

# State spellings (letters only, upper case) and the code each one maps to.
STATE_ALIASES = {
    "NSW": "NSW", "VIC": "VIC", "QLD": "QLD", "SA": "SA",
    "WA": "WA", "TAS": "TAS", "NT": "NT", "ACT": "ACT",
    "NEWSOUTHWALES": "NSW", "VICTORIA": "VIC", "QUEENSLAND": "QLD",
    "SOUTHAUSTRALIA": "SA", "WESTERNAUSTRALIA": "WA", "TASMANIA": "TAS",
    "NORTHERNTERRITORY": "NT", "AUSTRALIANCAPITALTERRITORY": "ACT",
}

# Full state names by code.
STATE_NAMES = {
    "NSW": "New South Wales", "VIC": "Victoria", "QLD": "Queensland",
    "SA": "South Australia", "WA": "Western Australia", "TAS": "Tasmania",
    "NT": "Northern Territory", "ACT": "Australian Capital Territory",
}

# First postcode digits that are consistent with each state code.
POSTCODE_FIRST_DIGITS = {
    "NSW": ("1", "2"), "ACT": ("2",), "VIC": ("3",), "QLD": ("4",),
    "SA": ("5",), "WA": ("6",), "TAS": ("7",), "NT": ("0",),
}

# Ordered property-type rules: first substring match wins.
PROPERTY_TYPE_RULES = (
    ("townhouse", ("town",)),
    ("duplex", ("duplex", "semi")),
    ("house", ("house", "detached")),
    ("unit_apartment", ("unit", "apartment", "flat")),
    ("villa", ("villa",)),
    ("land", ("land", "vacant")),
)

TRUE_WORDS = ("yes", "y", "true", "1")
FALSE_WORDS = ("no", "n", "false", "0")


def literal_map(mapping: dict) -> Column:
    """A literal map column, for lookups with ``try_element_at``."""
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def _case_map_sql(x: str, mapping: dict) -> str:
    return f"CASE {x} " + " ".join(f"WHEN {lit_sql(k)} THEN {lit_sql(v)}" for k, v in mapping.items()) + " END"


def state_code(c: str, aliases=STATE_ALIASES) -> Column:
    """Letters only, upper-cased, mapped to a state code; anything else NULL."""
    x = ident(c)
    letters = f"regexp_replace(upper({x}), '[^A-Z]', '')"
    return F.expr(f"CASE WHEN NOT {is_marker_sql(x)} THEN {_case_map_sql(letters, aliases)} END")


def state_name(code: str) -> Column:
    return F.expr(_case_map_sql(ident(code), STATE_NAMES))


def postcode(c: str) -> Column:
    """The postcode's digits when exactly four remain, else NULL."""
    digits = f"regexp_replace({ident(c)}, '[^0-9]', '')"
    return F.expr(f"CASE WHEN length({digits}) = 4 THEN {digits} END")


def postcode_state_mismatch(code: str, pc: str) -> Column:
    """True unless both are known and the postcode's first digit fits the state."""
    st, p = ident(code), ident(pc)
    fits = " OR ".join(f"({st} = {lit_sql(s)} AND substring({p}, 1, 1) IN {in_list_sql(d)})"
                       for s, d in POSTCODE_FIRST_DIGITS.items())
    return F.expr(f"NOT ({p} IS NOT NULL AND {st} IS NOT NULL AND coalesce({fits}, false))")


def categorise(c: str, rules=PROPERTY_TYPE_RULES, default: str = "unknown") -> Column:
    """First rule whose substrings occur in the lower-cased text wins."""
    low = f"lower(coalesce({ident(c)}, ''))"
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({low}, {lit_sql(n)})" for n in needles) + f" THEN {lit_sql(code)}"
        for code, needles in rules)
    return F.expr(f"CASE {whens} ELSE {lit_sql(default)} END")


def yes_no(c: str) -> Column:
    """After dropping everything but a-z and 0-9: yes/y/true/1 true, no/n/false/0 false, else NULL."""
    x = ident(c)
    v = f"regexp_replace(lower({x}), '[^a-z0-9]', '')"
    return F.expr(f"CASE WHEN {is_marker_sql(x)} THEN NULL WHEN {v} IN {in_list_sql(TRUE_WORDS)} THEN true "
                  f"WHEN {v} IN {in_list_sql(FALSE_WORDS)} THEN false END")


def phone_digits(c: str) -> Column:
    """Digits and '+' of a phone number; markers and NULL give ''."""
    x = ident(c)
    return F.expr(f"regexp_replace(CASE WHEN {is_marker_sql(x)} THEN '' ELSE {x} END, '[^0-9+]', '')")


def phone_plausible(digits: str, lo: int = 8, hi: int = 13) -> Column:
    return F.expr(f"length({ident(digits)}) BETWEEN {lo} AND {hi}")


def mask_phone(digits: str, keep: int = 4, lo: int = 8, hi: int = 13) -> Column:
    """Stars for all but the last ``keep`` characters of a plausible number, else NULL."""
    d = ident(digits)
    return F.expr(f"CASE WHEN length({d}) BETWEEN {lo} AND {hi} "
                  f"THEN concat(repeat('*', length({d}) - {keep}), right({d}, {keep})) END")
