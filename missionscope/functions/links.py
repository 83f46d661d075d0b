"""Column expressions for the social-link cell of the office extract.

An office row carries all of its links in one text cell. Every link is
followed by a separator, so the separator acts as a terminator: the piece
after the last separator is never a link, even when the exporter forgot the
final separator. The functions here stay JVM-side (no Python UDFs) so they
fuse into whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator written after each link: two spaces, '//', two spaces.
LINK_SEPARATOR = "  //  "

# A piece is URL-like when it starts, case-sensitively, with one of these.
URL_PREFIXES = (
    "http",
    "www",
    "twitter",
    "Twitter",
    "facebook",
    "Facebook",
    "instagram",
    "Instagram",
    "linkedin",
)

# Platform rules in priority order: the first platform whose lower-case or
# capitalised name occurs anywhere in the URL wins; no match gives ''.
PLATFORMS = ("Twitter", "Instagram", "Facebook", "Linkedin", "Flickr", "Youtube")

NO_PLATFORM = ""


def literal_pattern(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_cell(cell: Column, separator: str = LINK_SEPARATOR) -> Column:
    """All pieces of a cell, empty pieces included; null for a null cell."""
    return F.split(cell, literal_pattern(separator), -1)


def drop_last(pieces: Column) -> Column:
    """The pieces before the last one: the separator terminates every link."""
    return F.slice(pieces, F.lit(1), F.size(pieces) - 1)


def terminated_pieces(cell: Column, separator: str = LINK_SEPARATOR) -> Column:
    """Candidate links of a cell: split, then discard the final piece."""
    return drop_last(split_cell(cell, separator))


def starts_with_any(value: Column, prefixes: Sequence[str] = URL_PREFIXES) -> Column:
    """Case-sensitive prefix test against any of ``prefixes``."""
    test = F.lit(False)
    for prefix in prefixes:
        test = test | value.startswith(prefix)
    return test


def platform_of(url: Column, platforms: Sequence[str] = PLATFORMS) -> Column:
    """First platform whose lower-case or capitalised name the URL contains."""
    label = F.lit(NO_PLATFORM)
    for name in reversed(platforms):
        hit = url.contains(name.lower()) | url.contains(name)
        label = F.when(hit, F.lit(name)).otherwise(label)
    return label


def ends_with_separator(cell: Column, separator: str = LINK_SEPARATOR) -> Column:
    """True when the cell ends with the separator, i.e. its last link is terminated."""
    return cell.endswith(separator)


def rejection_reason(piece: Column) -> Column:
    """Why a piece failed the prefix test, in the order the checks apply."""
    return (
        F.when(piece == "", F.lit("empty"))
        .when(piece.rlike("^\\s"), F.lit("leading_space"))
        .when(piece.startswith("@"), F.lit("handle"))
        .otherwise(F.lit("unknown_prefix"))
    )
