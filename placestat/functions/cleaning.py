"""Column expressions of the upload-cleaning rules (categories, salaries, codes).

Cells come without white space around them (see `placestat.operators.clean`).
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES, Rules
from placestat.functions.common import col_, leading_number, to_fixed_2, ws_trim


def code_lookup(code: Column, table: dict[str, str]) -> Column:
    """Dictionary lookup of a code; NULL when the code is unknown."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    return F.try_element_at(m, code)


def std_gender(c: str | Column) -> Column:
    v = F.upper(col_(c))
    return (F.when(c_blank(c), F.lit(None).cast("string"))
            .when(v.isin("M", "MALE"), "Male")
            .when(v.isin("F", "FEMALE"), "Female")
            .otherwise("Other"))


def std_offer_type(c: str | Column) -> Column:
    v = F.upper(col_(c))
    return (F.when(c_blank(c), "NA")
            .when(v == "IT", "IT")
            .when(v.isin("NON-IT", "NONIT", "NON IT"), "Non-IT")
            .when(v == "CORE", "Core")
            .otherwise("NA"))


def std_source(c: str | Column) -> Column:
    v = F.upper(col_(c))
    return (F.when(c_blank(c), "On-Campus")
            .when(v.contains("OFF"), "Off-Campus")
            .when(v.contains("POOL"), "Pool")
            .otherwise("On-Campus"))


def std_fmml_status(c: str | Column) -> Column:
    v = F.upper(col_(c))
    return (F.when(c_blank(c), "Enrolled")
            .when(v.contains("COMP"), "Completed")
            .when(v.contains("DROP"), "Dropped")
            .otherwise("Enrolled"))


def std_khub_status(c: str | Column) -> Column:
    v = F.upper(col_(c))
    return (F.when(c_blank(c), "Active")
            .when(v.contains("COMP"), "Completed")
            .when(v.contains("INACT"), "Inactive")
            .otherwise("Active"))


def c_blank(c: str | Column) -> Column:
    c = col_(c)
    return c.isNull() | (c == "")


def with_salary(df: DataFrame, text: str | Column, out: str) -> DataFrame:
    """Add column `out`: salary text converted to lakhs per annum, never NULL.

    After removing currency marks: no number gives 0; a trailing K means
    thousands a month; 1000 or more is rupees a month; under 100 is already
    LPA; 100 to 999 is thousands a month.  Arithmetic is in doubles in the
    a fixed order, then rounded like JavaScript's toFixed(2).  The
    steps are separate columns so each regex runs once per row.
    """
    clean = F.regexp_replace(F.upper(F.coalesce(col_(text), F.lit(""))), "₹|INR|RS\\.?", "")
    df = df.withColumn("_sal_c", clean).withColumn("_sal_t", ws_trim("_sal_c"))
    t = F.col("_sal_t")
    # The number before a trailing K is the one that the text starts with.
    df = df.withColumn("_sal_n", leading_number(t))
    n = F.col("_sal_n")
    value = (F.when(t.endswith("K"), F.coalesce(n * 0.12, F.lit(0.0)))
             .when(n.isNull(), F.lit(0.0))
             .when(n >= 1000, (n * 12) / 100000)
             .when(n < 100, n)
             .otherwise((n * 1000 * 12) / 100000))
    df = df.withColumn("_sal_v", value)
    return df.withColumn(out, to_fixed_2(F.col("_sal_v"))).drop("_sal_c", "_sal_t", "_sal_n", "_sal_v")


def college_from(cell: Column, roll: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Explicit college (upper-cased), else the roll-number code, else the default."""
    r = F.upper(roll)
    coded = F.when(F.length(r) >= 8, code_lookup(F.substring(r, 3, 2), rules.college_codes))
    return F.coalesce(F.when(~c_blank(cell), F.upper(cell)), coded, F.lit(rules.default_college))


def branch_from(cell: Column, roll: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Explicit branch as written, else the roll-number code, else the default."""
    r = F.upper(roll)
    coded = F.when(F.length(r) >= 8, code_lookup(F.substring(r, 7, 2), rules.branch_codes))
    return F.coalesce(F.when(~c_blank(cell), cell), coded, F.lit(rules.default_branch))
