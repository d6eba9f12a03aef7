"""Cleansing rules as Spark Column expressions.

All rules are built-in expressions, so they stay inside whole-stage codegen
and need no Python at execution time.  Text trimming removes U+0020 spaces
only: tabs, no-break spaces and carriage returns are kept, as the source
systems treat them as data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces (other white space is kept)."""
    return F.trim(_col(c))


def norm_code(c: ColumnOrName) -> Column:
    """Upper-cased, space-trimmed code used for code lookups."""
    return F.upper(F.trim(_col(c)))


def map_codes(
    c: ColumnOrName,
    mapping: Mapping[str, str | Sequence[str]],
    default: str | Column | None = "N/A",
) -> Column:
    """Spell out a code.

    ``mapping`` maps a label to the code (or codes) that mean it; codes are
    compared after upper-casing and trimming spaces.  Anything else, NULL
    included, becomes ``default`` (a literal or a Column).
    """
    key = norm_code(c)
    expr = None
    for label, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = key == codes[0] if len(codes) == 1 else key.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


# Marital status, CRM gender, product line and ERP gender code lists of the
# source systems: label -> accepted codes (after upper-case and trim).
MARITAL_STATUS = {"SINGLE": "S", "MARRIED": "M"}
CRM_GENDER = {"FEMALE": "F", "MALE": "M"}
PRODUCT_LINE = {"Mountain": "M", "Road": "R", "Other Sales": "S", "Touring": "T"}
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}


def category_id(product_key: ColumnOrName) -> Column:
    """Characters 1-5 of the product key with '-' turned into '_' (e.g. AC-HE -> AC_HE)."""
    return F.translate(F.substring(_col(product_key), 1, 5), "-", "_")


def product_suffix(product_key: ColumnOrName) -> Column:
    """The product key from character 7 on; empty when the key is shorter."""
    return F.substring(_col(product_key), 7, 2147483647)


def fill_null(c: ColumnOrName, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def int_to_date(c: ColumnOrName) -> Column:
    """Parse a yyyyMMdd integer date.

    NULL when the value is 0, NULL, its decimal text is not 8 characters long
    (a minus sign counts, so only 10000000..99999999 qualify), or it names no
    calendar day.  No range limit.  Built from integer arithmetic, which is
    much cheaper per row than formatting and parsing text.
    """
    v = _col(c).cast("int")
    eight_digits = (v >= 10000000) & (v <= 99999999)
    day = F.try_make_timestamp_ntz(
        F.floor(v / 10000).cast("int"), (F.floor(v / 100) % 100).cast("int"), (v % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(eight_digits, day.cast("date"))


def repair_amount(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales amount = quantity x |price| when the amount is missing, not positive
    or inconsistent; otherwise the amount as sent.  Reads raw inputs only.

    NULL when the product passes the int range: no amount can be stated, so the
    line is set aside with the reason ``sales`` instead of stopping a load."""
    s, q, p = _col(sales), _col(qty), _col(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    bad = s.isNull() | (s <= 0) | (s.cast("bigint") != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(s)


def repair_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price = raw sales / quantity (truncated toward zero) when the price
    is missing or not positive; NULL when quantity is 0 or NULL."""
    s, q, p = _col(sales), _col(qty), _col(price)
    derived = F.call_function("div", s.cast("bigint"), F.nullif(q, F.lit(0)).cast("bigint")).try_cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any letter case; no trimming first."""
    x = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(x, 1, n)) == prefix.upper(), F.substring(x, n + 1, 2147483647)).otherwise(x)


def null_if_after(c: ColumnOrName, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; earlier dates, however old, stay."""
    x = _col(c)
    return F.when(x <= F.lit(as_of), x)


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


# Country spellings folded to one name (compared upper-cased and trimmed).
COUNTRY_NAMES = {"Germany": ("DE",), "United States": ("US", "USA")}


def normalize_country(c: ColumnOrName) -> Column:
    """Known country codes become names, blank or NULL becomes 'N/A', anything
    else is kept as its trimmed text with its case."""
    t = trim_spaces(c)
    blank = t.isNull() | (t == "")
    return F.when(blank, F.lit("N/A")).otherwise(map_codes(t, COUNTRY_NAMES, default=t))
