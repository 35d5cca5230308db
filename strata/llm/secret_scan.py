"""Find secrets in text: known formats, and literals assigned to sensitive names.

Known formats alone miss most passwords, which look like any other string.
What gives them away is the name they are assigned to.  The scan therefore
reads ``name = value`` and ``name: value`` pairs out of source code and
configuration, follows constants from where they are set to where they are
used, and judges each string literal by the most sensitive name it reaches.
An unquoted value that names no known constant is a literal up to the end of its
line, as in configuration files.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "literal")
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_MIN_ASSIGNED = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# A name, perhaps its type, an assignment sign, and the first term of the value.
_TYPE = r""":\x20*(?:&(?:'\w+\x20)?)?[A-Za-z_][\w.\x20|,\[\]<>?]{0,80}(?:(?<=\x20)=(?=\x20)|=(?=\x20*["']))"""
_TARGET = re.compile(rf"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*)["']?\s*(?:{_TYPE}|:=|=>|=(?!=)|:(?!:))\s*""", re.ASCII)
# A term of the value: a literal on one line, or the name of a constant; "+" joins terms.
_TERM = re.compile(
    r"""(?:(?:[bBfFrRuU]{1,2}(?=["']))?(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)')|([A-Za-z_$][\w.$]*+)(?![-@!#%^&*/=~:?]))(\s*\+\s*)?""", re.ASCII)
# An unquoted value without blanks, and what follows if it is the last of its line: nothing or a comment.
_BARE = re.compile(r"\S++([^\S\n]*+(?:\n|\Z|(?<=\s)(?:#|//|;)))?")
_BRACKETS = {")": "(", "]": "[", "}": "{"}
# Code and type names in the place of an unquoted value: calls, subscripts, shell variables.
_CODE = re.compile(r"[A-Za-z_$][\w.$]*[(\[]|\$[A-Z_][A-Z0-9_]*$|\$\(|(?:string|number|boolean|object|required|optional)$", re.ASCII)
# A name such as config.password or db_token, which refers to a secret and isn't one.
_REFERENCE = re.compile(r"[A-Za-z]+(?:[._][A-Za-z]+)+")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How sensitive a name is that has these parts, from 0 to 1.
_SENSITIVE = {
    ("password",): 1.0, ("passwd",): 1.0, ("passphrase",): 1.0, ("pwd",): 0.9, ("pass",): 0.7, ("secret",): 1.0,
    ("credential",): 0.9, ("credentials",): 0.9, ("token",): 0.8, ("apikey",): 1.0, ("api", "key"): 1.0,
    ("private", "key"): 1.0, ("access", "key"): 1.0, ("encryption", "key"): 1.0, ("signing", "key"): 1.0,
    ("auth",): 0.6, ("authorization",): 0.6, ("connection", "string"): 0.6,
}
_PLACEHOLDER = re.compile(r"(?i)^(?:change_?me|example|placeholder|none|null|true|false|your.*|x+|\*+|<.*>|\$?\{.*\}|%.*%)$")
# A literal counts from this product of name sensitivity and literal strength.
THRESHOLD = 0.5


def name_sensitivity(name: str) -> float:
    """0 to 1: how surely a variable of this name holds a secret."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    pairs = set(zip(parts, parts[1:])) | {(p,) for p in parts}
    return max((weight for key, weight in _SENSITIVE.items() if key in pairs), default=0.0)


def literal_strength(value: str) -> float:
    """0 to 1: how much a literal looks like a chosen or generated secret, not like prose or a placeholder."""
    if len(value) < _MIN_ASSIGNED or any(c.isspace() for c in value) or _PLACEHOLDER.match(value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return min(1.0, entropy / 2.5)


def _bare_value(text: str, at: int, end: int) -> tuple[int, int] | None:
    """Span of the unquoted literal between two offsets, or None if code stands there."""
    if text[at] in "\"'`([{#":
        return None
    # Signs that end a statement or a list aren't part of it.
    while end > at and (text[end - 1] in ";," or text[end - 1] in _BRACKETS and text.find(_BRACKETS[text[end - 1]], at, end) < 0):
        end -= 1
    value = text[at:end]
    if not value or _CODE.match(value) or _REFERENCE.fullmatch(value) and name_sensitivity(value):
        return None
    return at, end


def _assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    constants: dict[str, list[tuple[int, int]]] = {}
    # End of the last unquoted value, and whether a sensitive name has it.
    bare_end, taken = 0, False
    for target in _TARGET.finditer(text):
        parts, at = [], target.end()
        sensitivity = name_sensitivity(target[1])
        while term := _TERM.match(text, at):
            at = term.end()
            if term[3] is not None:
                parts += constants.get(term[3], [])
            else:
                parts.append(term.span(1 if term[1] is not None else 2))
            if term[4] is None:
                break
        # An unquoted value stands on the line of its name.  Names inside one only count if they are the first sensitive ones.
        at = target.end()
        if not parts and "\n" not in text[target.end(1):at] and (at >= bare_end or sensitivity and not taken):
            if at >= bare_end and (bare := _BARE.match(text, at)):
                bare_end, taken = (bare.start(1), False) if bare[1] is not None else (bare.end(), True)
            if at < bare_end and not taken:
                taken = sensitivity > 0
                if span := _bare_value(text, at, bare_end):
                    parts.append(span)
        if not parts:
            continue
        parts = list(dict.fromkeys(parts))
        constants[target[1]] = parts
        if sensitivity and sensitivity * literal_strength("".join(text[a:b] for a, b in parts)) >= THRESHOLD:
            yield from parts


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, ordered by start, then kind; offsets in code points."""
    if not text:
        return []
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
        known = list(spans)
        spans += [("literal", a, b) for a, b in sorted(set(_assigned_literals(text)))
                  if b > a and not any(s <= a and b <= e for _, s, e in known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPANS)
def _find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) with every secret of a text column.

    Kinds: ``assign`` (a sensitive word, a sign and a value of 6 or more
    characters), ``access`` (access key ids), ``hex`` (24 or more hexadecimal
    digits) and ``literal`` (a string that reaches a sensitive name by
    assignment and lies in none of the others).  Offsets count code points, the
    end is exclusive.  A NULL or empty text gives an empty array.
    """
    return _find(text)
