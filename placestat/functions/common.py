"""Column expressions used across reports and cleaning jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES, Rules

# The white space of JavaScript's trim and of its \s regex class: tab, line
# feed, vertical tab, form feed, carriage return, space, no-break space,
# ogham space mark, en quad .. hair space (U+2000-U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space and the byte-order mark.  Spark's trim removes only ' '.
JS_SPACES = ("\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
             + "\u2028\u2029\u202f\u205f\u3000\ufeff")
WS_CLASS = ("[\\t\\n\\x0B\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
            "\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_printable(c: Column) -> Column:
    """Whether a text's first character is one of '!' to '~': visible ASCII."""
    return (c >= "!") & (c < "\x7f")


def ws_trim(c: str | Column) -> Column:
    """Trim all Unicode white space (tabs, no-break spaces ...), not only ' '.

    Trimming looks every end character up in the list of spaces, which is
    slow, so texts that start and end with visible ASCII are left as they
    are.  `c` is read several times: give a column, not a long expression.
    """
    c = col_(c)
    return F.when(_starts_printable(c) & _starts_printable(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(JS_SPACES)))


def ws_blank(c: str | Column) -> Column:
    """Whether a text holds nothing but white space (NULL for NULL)."""
    c = col_(c)
    return ~_starts_printable(c) & (F.btrim(c, F.lit(JS_SPACES)) == "")


def blank_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def is_placeholder(c: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Stored company names that mean "no company" (trim + upper-case match)."""
    return F.upper(F.trim(col_(c))).isin(*rules.placeholder_companies)


def is_campus(c: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    return col_(c).isin(*rules.campus_sources)


def _floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor division of non-negative longs."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def pct(a: str | Column, b: str | Column, scale: int = 2, zero: bool = False) -> Column:
    """100 * a / b rounded half up to `scale` places, exactly.

    NULL when b is NULL or 0, or 0 instead when `zero` is set.  Counts are
    non-negative, so half up is floor((2 * 10^(scale+2) * a + b) / (2 * b)).
    """
    a, b = col_(a).cast("long"), col_(b).cast("long")
    k = 2 * 10 ** (scale + 2)
    q = _floor_div(a * F.lit(k) + b, b * 2)
    value = (q.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(10,{scale})")
    empty = F.lit(0).cast(f"decimal(10,{scale})") if zero else F.lit(None).cast(f"decimal(10,{scale})")
    return F.when(b.isNull() | (b == 0), empty).otherwise(value)


def ratio_half_up(total: str | Column, count: str | Column, scale: int = 2,
                  in_scale: int = 2) -> Column:
    """total / count rounded half up (away from zero) to `scale` places.

    `total` is an exact decimal with `in_scale` places (a SUM of decimals),
    `count` a positive integer.  Computed on integers, so averages of money
    never pick up a second rounding.  NULL when count is 0 or NULL.
    """
    total, count = col_(total), col_(count).cast("long")
    if scale < in_scale:
        raise ValueError("scale must be at least in_scale")
    units = (total * F.lit(10 ** in_scale)).cast("decimal(38,0)")
    num = F.abs(units) * F.lit(2 * 10 ** (scale - in_scale)) + count
    den = (count * 2).cast("decimal(38,0)")
    # num and den are integers: subtracting the remainder keeps the quotient
    # exact, where a plain decimal division would round at six places.
    q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(10,{scale})")
    return F.when(count.isNull() | (count == 0) | total.isNull(), F.lit(None).cast(f"decimal(10,{scale})")).otherwise(value)


def median_2dp(c: str | Column) -> Column:
    """Exact continuous median, rounded half up to 2 places.

    `percentile` interpolates in double precision, so the midpoint of 3.01
    and 3.02 arrives as 3.01499...; casting to three places first restores
    the exact midpoint before the half-up rounding.
    """
    return F.round(F.percentile(col_(c), F.lit(0.5)).cast("decimal(9,3)"), 2).cast("decimal(10,2)")


def salary_band(c: str | Column, rules: Rules = DEFAULT_RULES) -> tuple[Column, Column]:
    """(label, order) of the first band whose lower bound the salary reaches."""
    c = col_(c)
    label = F.lit(rules.lowest_band[0])
    order = F.lit(rules.lowest_band[1])
    for bound, name, rank in reversed(rules.ctc_bands):
        label = F.when(c >= bound, F.lit(name)).otherwise(label)
        order = F.when(c >= bound, F.lit(rank)).otherwise(order)
    return label, order.cast("int")


def leading_number_text(c: str | Column) -> Column:
    """The decimal number that a trimmed text starts with, as written ('' if none).

    Mirrors parseFloat: optional sign, digits with an optional fraction, an
    optional exponent; anything after it (a comma, a unit) is ignored.
    """
    return F.regexp_extract(col_(c), r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)", 1)


def as_number(text: str | Column) -> Column:
    """A number text as a double; NULL for ''."""
    text = col_(text)
    return F.when(text != "", text.try_cast("double"))


def leading_number(c: str | Column) -> Column:
    """`leading_number_text` as a double (NULL if none)."""
    return as_number(leading_number_text(c))


def to_fixed_2(x: str | Column) -> Column:
    """Round a double to 2 places the way Number.toFixed(2) does.

    toFixed rounds the exact binary value, so 1.005 (stored as 1.00499...)
    gives 1.00.  format_number also rounds the binary value but half-even;
    exact ties (x * 8 an odd integer) take Spark's half-up `round` instead.
    """
    x = col_(x)
    tie = (F.pmod(x * 8, F.lit(2.0)) == 1.0)
    return F.when(tie, F.round(x, 2).cast("decimal(20,2)")).otherwise(
        F.call_function("format_number", x, F.lit("0.00")).try_cast("decimal(20,2)"))
