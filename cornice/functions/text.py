"""Text cleaning as native Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV field after a separator: a double-quoted field (with "" escapes) or
# anything up to the next comma.  Matching is done on "," + line so every
# field, including empty ones, is preceded by exactly one separator.
# Possessive repeats keep the match flat, however long a quoted field is.
_CSV_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# Spellings that mean "no value" in the raw files, compared in lower case.
MISSING_SPELLINGS = ["", "nan", "none", "-9999", "-9999.0"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(text) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    t = col_(text)
    # Few lines have either, so most are not searched.
    return F.when(t.startswith("\ufeff") | t.contains("\r"),
                  F.regexp_replace(F.regexp_replace(t, "^\ufeff", ""), "\r$", "")).otherwise(t)


def unquote(field) -> Column:
    """Remove one pair of enclosing double quotes and undo doubled quotes inside."""
    f = col_(field)
    quoted = f.rlike('^".*"$') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.regexp_replace(f, '^"', ""), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def without_quotes(text) -> Column:
    """Remove one pair of enclosing double quotes; quotes inside stay as they are."""
    t = col_(text)
    return F.when(t.startswith('"') & t.endswith('"') & (F.length(t) >= 2), F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def csv_fields(text) -> Column:
    """Split one CSV line into its fields (double quotes honoured and removed).

    Most lines hold no quote: those are cut at their commas without matching fields.
    """
    t = col_(text)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(_CSV_FIELD), 1), unquote)
    return F.when(t.contains('"'), quoted).otherwise(F.split(t, ",", -1))


def header_units(raw) -> Column:
    """Text of the first (...) or [...] group, trimmed and lower-cased, else null."""
    unit = F.regexp_extract(col_(raw), r"[\(\[]([^\)\]]*)[\)\]]", 1)
    has = col_(raw).rlike(r"[\(\[][^\)\]]*[\)\]]")
    return F.when(has, F.lower(F.trim(unit)))


def standardize(raw) -> Column:
    """Canonical spelling of a column or header key.

    Bracketed groups, double quotes and colons go; the rest is trimmed and
    lower-cased, and runs of spaces and hyphens become one underscore.
    """
    s = F.regexp_replace(col_(raw), r"\([^\)]*\)|\[[^\]]*\]", "")
    s = F.regexp_replace(s, '["\ufeff\r:]', "")
    s = F.lower(F.trim(s))
    return F.regexp_replace(s, "[ -]+", "_")


def missing_to_null(value) -> Column:
    """The trimmed text, or null for any spelling of a missing value.

    Empty text, 'nan', 'none', '-9999', '-9999.0' (any case), and any text
    that reads as the number -9999 or as NaN are missing.
    """
    t = F.trim(col_(value))
    num = t.try_cast("double")
    # Reading a number is dear, so only texts that can be one of the two numbers are read:
    # -9999 starts with its sign (or white space) and has two nines in a row, but for hexadecimal digits.
    low = F.lower(t)
    may_be_missing = ((low.startswith("-") | (low < "!")) & (low.contains("99") | low.contains("x"))) | low.contains("nan")
    reads_missing = F.when(may_be_missing, (num == F.lit(-9999.0)) | F.coalesce(F.isnan(num), F.lit(False))).otherwise(False)
    return F.when(t.isNull() | low.isin(MISSING_SPELLINGS) | reads_missing, F.lit(None).cast("string")).otherwise(t)


def to_number(value) -> Column:
    """A double for text that reads as a number (missing spellings, NaN among them, give null)."""
    return missing_to_null(value).try_cast("double")


def leading_int(text) -> Column:
    """The leading digits of a text as an integer ('12N' gives 12), else null."""
    digits = F.regexp_extract(F.trim(col_(text)), r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
