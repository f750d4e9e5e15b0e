"""Text functions, each a Column -> Column expression that stays in the JVM.

The compat cleaning is the one the classifier is trained with, so training and
scoring must both use it. Every step is a Java-regex ``regexp_replace``; chained,
they collapse into one projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII blank characters of Java's \s: space, tab, LF, VT, FF, CR.
BLANK_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: Column | str) -> Column:
    """Remove 'http' and the run of non-blank characters after it."""
    return F.regexp_replace(_col(c), "http\\S+", "")


def decode_entities(c: Column | str, profile: str = "compat") -> Column:
    """Turn &amp, &lt and &gt into and, <, >.

    compat leaves a following ';' in place (so '&amp;lt;' becomes 'and;lt;'), as
    the trained model expects; strict consumes it.
    """
    semi = ";?" if profile == "strict" else ""
    out = F.regexp_replace(_col(c), "&amp" + semi, "and")
    out = F.regexp_replace(out, "&lt" + semi, "<")
    return F.regexp_replace(out, "&gt" + semi, ">")


def replace_no_break_space(c: Column | str) -> Column:
    """U+00A0 becomes a plain space."""
    return F.regexp_replace(_col(c), "\u00a0", " ")


def join_lines(c: Column | str) -> Column:
    """Each run of CR/LF becomes one space."""
    return F.regexp_replace(_col(c), "[\\r\\n]+", " ")


def strip_mentions(c: Column | str) -> Column:
    """Remove '@' and the ASCII word after it (also inside mail addresses)."""
    return F.regexp_replace(_col(c), "@\\w+", "")


def strip_hashtags(c: Column | str) -> Column:
    """Remove '#' and the ASCII word after it."""
    return F.regexp_replace(_col(c), "#\\w+", "")


def squeeze_blanks(c: Column | str) -> Column:
    """Each run of ASCII blanks becomes one space; no trimming."""
    return F.regexp_replace(_col(c), "\\s+", " ")


CLEANING_STEPS = (
    strip_urls,
    decode_entities,
    replace_no_break_space,
    join_lines,
    strip_mentions,
    strip_hashtags,
    squeeze_blanks,
)


def clean_text(c: Column | str, profile: str = "compat") -> Column:
    """All cleaning steps in order: URLs, entities, no-break space, line breaks,
    mentions, hashtags, blanks. Null stays null."""
    if profile not in ("compat", "strict"):
        raise ValueError(f"unknown cleaning profile {profile!r}")
    out = _col(c)
    for step in CLEANING_STEPS:
        out = step(out, profile) if step is decode_entities else step(out)
    return out


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at every single ASCII blank.

    Empty pieces between and before separators stay, empty pieces at the end are
    dropped: ' hello' -> ['', 'hello'], 'a b ' -> ['a', 'b'], ' ' -> [],
    '' -> ['']. This is the token list of the ML Tokenizer, in SQL form.
    """
    text = F.lower(_col(c))
    trimmed = F.regexp_replace(text, BLANK_CLASS + "+$", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, BLANK_CLASS))
    )


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character only; the rest is unchanged."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def sentiment_label(flag: Column | str) -> Column:
    """'positive' for a true (or 1.0) flag, else 'negative' (null included)."""
    flag = _col(flag)
    return F.when(flag.cast("double") == 1.0, "positive").otherwise("negative")


def label_from_polarity(polarity: Column | str) -> Column:
    """Fixed classifier label: polarity 0 -> 0.0, 4 -> 1.0, anything else null.

    The meaning never depends on class balance.
    """
    p = _col(polarity)
    return F.when(p == 0, F.lit(0.0)).when(p == 4, F.lit(1.0)).otherwise(F.lit(None).cast("double"))
