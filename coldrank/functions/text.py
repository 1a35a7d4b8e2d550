"""Text-cleaning expressions for catalogue descriptions.

All steps are built-in regexp_replace / trim / substring calls, so the whole
chain runs inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldrank.config import BOILERPLATE_PHRASES, MAX_DESCRIPTION_CHARS

# NBSP, CR, LF and TAB runs become one space before the general white-space collapse.
CONTROL_SPACE_RUN = "[\u00a0\r\n\t]+"
SPACE_RUN = "\\s+"


def joined_paragraphs(col: str | Column = "description") -> Column:
    """Paragraphs joined by one space; null paragraphs skipped, a null list gives ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat_ws(" ", c), F.lit(""))


def remove_phrases(text: Column, phrases=BOILERPLATE_PHRASES) -> Column:
    """Delete each phrase as a whole word, case-sensitively, in the given order."""
    for phrase in phrases:
        text = F.regexp_replace(text, "\\b" + re.escape(phrase) + "\\b", "")
    return text


def clean_description(col: str | Column = "description", phrases=BOILERPLATE_PHRASES,
                      max_chars: int = MAX_DESCRIPTION_CHARS) -> Column:
    """Description paragraphs as one cleaned string of at most max_chars characters."""
    d = joined_paragraphs(col)
    d = F.regexp_replace(d, CONTROL_SPACE_RUN, " ")
    d = F.trim(F.regexp_replace(d, SPACE_RUN, " "))
    d = remove_phrases(d, phrases)
    d = F.trim(F.regexp_replace(d, SPACE_RUN, " "))
    return F.substring(d, 1, int(max_chars))


def item_text(title: str | Column = "title", description: str | Column = "description",
              phrases=BOILERPLATE_PHRASES, max_chars: int = MAX_DESCRIPTION_CHARS) -> Column:
    """trim(title + ' ' + cleaned description), a null title read as ''."""
    t = F.col(title) if isinstance(title, str) else title
    return F.trim(F.concat(F.coalesce(t.cast("string"), F.lit("")), F.lit(" "),
                           clean_description(description, phrases, max_chars)))
