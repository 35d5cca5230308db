"""Text rules: trimming, capitalization, code lookups and key shapes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a value that is missing, blank or not recognised.
NOT_AVAILABLE = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces; other whitespace stays."""
    return F.trim(_col(c))


def capitalize_first(c: Column | str, default: str = NOT_AVAILABLE) -> Column:
    """Trim, then upper-case the first character and lower-case the rest.

    ``'  mARY aNN'`` becomes ``'Mary ann'``: only the first character of the
    whole value is capitalized, unlike ``initcap``.  Blank or NULL gives
    ``default``.
    """
    t = trim_spaces(c)
    capitalized = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))
    return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(capitalized)


def decode(c: Column | str, labels: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE) -> Column:
    """Closed lookup: the trimmed, upper-cased code picks its label.

    ``labels`` maps each label to the codes that mean it; anything else,
    blank or NULL gives ``default``.
    """
    code = F.upper(trim_spaces(c))
    out = None
    for label, codes in labels.items():
        cond = code.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def standardize(c: Column | str, aliases: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE) -> Column:
    """Open lookup: known aliases become their label, other values stay trimmed.

    Aliases compare on the trimmed, upper-cased value.  Blank or NULL gives
    ``default``; any other value is kept trimmed, in its own case.
    """
    t = trim_spaces(c)
    code = F.upper(t)
    out = F.when(t.isNull() | (t == ""), F.lit(default))
    for label, codes in aliases.items():
        out = out.when(code.isin(*codes), F.lit(label))
    return out.otherwise(t)


def key_shape(c: Column | str) -> Column:
    """Shape of a key: every ASCII letter becomes 'A' and every digit '9'."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[A-Za-z]", "A"), "[0-9]", "9")


def resolve_gender(primary: Column, fallback: Column, default: str = NOT_AVAILABLE) -> Column:
    """The primary source's value unless it is ``default``, then the fallback's if known."""
    return F.when(primary != F.lit(default), primary).otherwise(F.coalesce(fallback, F.lit(default)))
