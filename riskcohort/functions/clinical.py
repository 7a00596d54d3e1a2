"""Column expressions for cleaning raw extract values and clinical formulas.

All functions return Spark Columns built from built-in expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcohort.functions.vocab import ICD9_CHAPTERS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(date_text) -> Column:
    """Year of a raw date text: its first four characters as an integer, else null."""
    return F.substring(_col(date_text), 1, 4).try_cast("int")


def period_date(date_text) -> Column:
    """YYYYMMDD integer of a raw date text: its first eight characters, else null."""
    return F.substring(_col(date_text), 1, 8).try_cast("int")


def four_digit_year(date_text) -> Column:
    """First four characters as an integer only when they are four digits."""
    head = F.substring(_col(date_text), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def sample_date(date_text) -> Column:
    """Calendar date of the first eight characters (YYYYMMDD), null when not a valid date."""
    return F.try_to_date(F.substring(_col(date_text), 1, 8), "yyyyMMdd")


def period_day(date_text) -> Column:
    """YYYYMMDD integer of a raw date text, only where its first eight characters are a valid date."""
    head = F.substring(_col(date_text), 1, 8)
    return F.when(head.rlike("^[0-9]{8}$") & sample_date(head).isNotNull(), head.try_cast("int"))


def icd9_is_numeric(code) -> Column:
    """Diagnosis codes that start with a digit; drops V and E codes, blanks and nulls."""
    return F.coalesce(_col(code).rlike("^[0-9]"), F.lit(False))


def icd9_clean(code) -> Column:
    """Remove every space and repair the letter O typed for a zero in 907.0."""
    no_space = F.regexp_replace(_col(code), " ", "")
    return F.when(no_space == "907.O", F.lit("907.0")).otherwise(no_space)


def icd9_prefix(clean_code) -> Column:
    """Integer before the first dot (the whole code when it has no dot)."""
    return F.substring_index(_col(clean_code), ".", 1).try_cast("int")


def icd9_chapter(prefix) -> Column:
    """ICD-9 chapter 1-17 of a numeric prefix; 0 when unknown or out of range."""
    p = _col(prefix)
    expr = F
    for chapter, lo, hi in ICD9_CHAPTERS:
        expr = expr.when(p.between(lo, hi), F.lit(chapter))
    return expr.otherwise(F.lit(0))


def drug_word(text) -> Column:
    """Brand word of a free-text dispensing, or null when nothing usable remains.

    In order: reject text with any non-ASCII character; split on white space;
    drop words starting with a digit; lower-case; remove dots; drop empty words;
    keep the first remaining word.
    """
    t = _col(text)
    words = F.split(t, r"\s+")
    words = F.filter(words, lambda w: ~w.rlike("^[0-9]"))
    words = F.transform(words, lambda w: F.regexp_replace(F.lower(w), r"\.", ""))
    words = F.filter(words, lambda w: w != "")
    first = F.get(words, 0)
    return F.when(t.isNotNull() & t.rlike(r"^[\x00-\x7F]*$"), first)


def lab_test_name(name) -> Column:
    """Lower-case a test name and remove apostrophes and spaces."""
    return F.translate(F.lower(_col(name)), "' ", "")


def egfr_ckd_epi(creatinine, age, female) -> Column:
    """CKD-EPI estimated glomerular filtration rate (mL/min/1.73m2).

    Null when any input is null; least/greatest would otherwise skip nulls.
    """
    s, a, fem = _col(creatinine), _col(age), _col(female)
    kappa = F.when(fem, F.lit(0.7)).otherwise(F.lit(0.9))
    alpha = F.when(fem, F.lit(-0.329)).otherwise(F.lit(-0.411))
    ratio = s / kappa
    value = (
        F.lit(141.0)
        * F.pow(F.least(ratio, F.lit(1.0)), alpha)
        * F.pow(F.greatest(ratio, F.lit(1.0)), F.lit(-1.209))
        * F.pow(F.lit(0.993), a)
        * F.when(fem, F.lit(1.018)).otherwise(F.lit(1.0))
    )
    return F.when(s.isNotNull() & a.isNotNull() & fem.isNotNull(), value)


def egfr_mdrd(creatinine, age, female) -> Column:
    """MDRD estimated glomerular filtration rate; null for age 0 or below."""
    s, a, fem = _col(creatinine), _col(age), _col(female)
    value = (
        F.lit(186.0)
        * F.pow(s, F.lit(-1.154))
        * F.pow(a, F.lit(-0.203))
        * F.when(fem, F.lit(0.742)).otherwise(F.lit(1.0))
    )
    return F.when((a > 0) & s.isNotNull() & fem.isNotNull(), value)


def hba1c_mmol_mol(pct) -> Column:
    """HbA1c percent to mmol/mol: round(10.93 * round(x, 1) - 23.5), halves to even."""
    x = _col(pct)
    value = F.bround(F.lit(10.93) * F.bround(x, 1) - F.lit(23.5), 0).cast("int")
    return F.when((x >= 3.0) & (x < 18.0), value)


def any_contains(col, patterns) -> Column:
    """True when the text contains any of the patterns."""
    c = _col(col)
    return reduce(lambda a, b: a | b, [c.contains(p) for p in patterns])


def half_up(col, digits: int) -> Column:
    """Round half away from zero, as reports do."""
    return F.round(_col(col), digits)
