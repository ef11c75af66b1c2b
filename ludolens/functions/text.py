"""Keyword search and Unicode-aware trimming."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, is_true

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def contains_keyword(
    text: ColumnOrName, keywords: Sequence[str], whole_words: bool = False
) -> Column:
    """Check whether the lowercased text contains any of the lowercase ``keywords``; return false for null."""
    if not keywords:
        return F.lit(False)
    pattern = "|".join(re.escape(keyword) for keyword in keywords)
    return is_true(
        F.lower(text).rlike(rf"\b(?:{pattern})\b" if whole_words else pattern)
    )


def trim_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))
