"""Link lines: ``"src: dst dst ..."`` parsed into ids, with a verdict per line.

A token is a maximal run of characters other than colon and space, trimmed of
U+0000..U+0020; empty tokens are dropped. A line is good when every token is ASCII
digits whose value fits a BIGINT (leading zeros allowed).

Checking that token by token needs lambda functions, which Spark interprets row by row
and which also keep Spark from reusing an identical sub-plan. The same verdict follows
from a few compiled scans of the whole line:

* a line holding nothing but colons, spaces and U+0000..U+0020 has no token (``empty``);
* a line is well formed when it is a sequence of colons, spaces, U+0000..U+001F and digit
  runs, where no digit run is followed by control characters and then another digit (a
  token such as ``1<TAB>2`` keeps its inner control after trimming). One anchored regex
  with possessive quantifiers checks this in a single pass without backtracking;
* in a well-formed line each token is controls, digits, controls, so the digit runs of
  the line are exactly its tokens in order;
* a digit run overflows BIGINT only with 20 or more significant digits, or with 19
  significant digits above 9223372036854775807; digit strings of equal length compare
  like their numbers, so the largest 19-digit run is compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, NULL_LINE, EMPTY_LINE, BAD_TOKEN = "good", "null", "empty", "bad_token"

NO_TOKEN = "^[:\\x00-\\x20]*+\\z"
WELL_FORMED = "^(?:[: \\x00-\\x1f]|[0-9]++(?![\\x00-\\x1f]*+[0-9]))*+\\z"
DIGIT_RUN = "[0-9]+"
# Runs that might not fit a BIGINT: 19 or more significant digits.
LONG_RUN = "[1-9][0-9]{18}"
TWENTY_OR_MORE = "(?<![0-9])0*+[1-9][0-9]{19}"
NINETEEN = "(?<![0-9])0*+([1-9][0-9]{18})(?![0-9])"
# The largest BIGINT.
BIGINT_MAX = "9223372036854775807"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def candidate_ids(line: Column | str) -> Column:
    """The digit runs of the line cast to BIGINT; the line's ids when it is good."""
    return F.regexp_extract_all(_col(line), F.lit(DIGIT_RUN), 0).try_cast("array<bigint>")


def overflows(line: Column | str) -> Column:
    """Some digit run of the line exceeds BIGINT."""
    line = _col(line)
    nineteen = F.array_max(F.regexp_extract_all(line, F.lit(NINETEEN), 1))
    return line.rlike(LONG_RUN) & (line.rlike(TWENTY_OR_MORE) | (F.coalesce(nineteen, F.lit("")) > F.lit(BIGINT_MAX)))


def line_status(line: Column | str) -> Column:
    """One of ``good``, ``null``, ``empty`` or ``bad_token``."""
    line = _col(line)
    return (F.when(line.isNull(), F.lit(NULL_LINE))
            .when(line.rlike(NO_TOKEN), F.lit(EMPTY_LINE))
            .when(~line.rlike(WELL_FORMED), F.lit(BAD_TOKEN))
            .when(overflows(line), F.lit(BAD_TOKEN))
            .otherwise(F.lit(GOOD)))
