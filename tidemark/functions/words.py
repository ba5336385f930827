"""Word tokenizer.

Lines split at runs of ASCII whitespace (space, tab, newline, vertical tab, form feed,
carriage return); each token loses every character other than ASCII letters, digits
and underscore; empty tokens are dropped; case is kept.  So ``café`` gives ``caf``,
purely non-Latin tokens vanish, and a no-break space (not ASCII whitespace) joins
its neighbours into one token.

Deleting non-word, non-space characters before splitting gives the same tokens as
cleaning each token after splitting (whitespace is never added or removed), and it
keeps the whole tokenizer in two regular expressions and ``array_remove``, all of
which run in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate words: space, \t, \n, \x0B, \f, \r.
ASCII_SPACE = r" \t\n\x0B\f\r"
NOT_WORD_OR_SPACE = rf"[^A-Za-z0-9_{ASCII_SPACE}]+"
SPACE_RUN = rf"[{ASCII_SPACE}]+"


def tokens(line: Column) -> Column:
    """Array of the cleaned, non-empty tokens of a line, in order."""
    cleaned = F.regexp_replace(line, NOT_WORD_OR_SPACE, "")
    return F.array_remove(F.split(cleaned, SPACE_RUN), "")
