"""Text keys for matching names that differ in case, outer white space or
Unicode composition.

Stored names are kept verbatim by every report.  Where a job must match a
stored name against a reference table, it compares a *key*: the name with
leading and trailing Unicode White_Space removed, put into composed Unicode
form (NFC) and fully case folded.  Spark has no NFC or case-folding
expression, so the key is computed by a vectorised pandas UDF; callers apply
it to the *distinct* values of a column (a small table), never row by row
over the orders.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
_JAVA_WS = ("[\\t\\n\\x0B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A"
            "\\u2028\\u2029\\u202F\\u205F\\u3000]")

# The same set as an RE2 character class, for SQL run by DuckDB.
SQL_WS_CLASS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def sql_trim(expr: str) -> str:
    """DuckDB SQL that trims Unicode White_Space from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{SQL_WS_CLASS}+|{SQL_WS_CLASS}+$', '', 'g')"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode White_Space (JVM-side)."""
    return F.regexp_replace(c, f"^{_JAVA_WS}+|{_JAVA_WS}+$", "")


def is_blank(c: Column) -> Column:
    """True for strings that are empty or only Unicode White_Space."""
    return c.rlike(f"^{_JAVA_WS}*$")


def fold_text(value: str | None, compose: bool = True) -> str | None:
    """Trim White_Space, optionally compose (NFC), then fully case fold."""
    if value is None:
        return None
    text = value.strip(WHITE_SPACE)
    if compose:
        text = unicodedata.normalize("NFC", text)
    return text.casefold()


@F.pandas_udf(T.StringType())
def _name_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: fold_text(v, compose=True), na_action="ignore")


@F.pandas_udf(T.StringType())
def _label_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: fold_text(v, compose=False), na_action="ignore")


# The keys are never null (a null name gets the empty key, which no reference
# name has).  A nullable key would let the optimizer infer an "is not null"
# filter from a join on it and push that filter, with the Python function
# inside, below the aggregate that produced the distinct names -- running the
# function once per order row instead of once per distinct name.

def name_key(c: Column) -> Column:
    """Matching key of a name: trimmed, NFC-composed and case folded."""
    return F.coalesce(_name_key(c), F.lit(""))


def label_key(c: Column) -> Column:
    """Matching key of a label: trimmed and case folded, no recomposition."""
    return F.coalesce(_label_key(c), F.lit(""))
