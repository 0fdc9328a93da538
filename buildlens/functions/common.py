"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_secs(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds as a double; null when either side is null."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


# Terminal escape sequences, in the order they are tried:
#   ESC [ params m                      colour changes
#   ESC ] text (BEL | ESC \)            window titles and other OSC strings
#   ESC [ params intermediates final    other CSI sequences (private modes, cursor moves)
#   ESC ( ) * + and one character       character-set selection
#   ESC and any character but [ or ]    two-character escapes
# An ESC matched by none of them is kept.
ESCAPE_SEQUENCE = (
    r"\x1b\[[0-9;:]*m"
    r"|\x1b\][^\x07\x1b]*(?:\x07|\x1b\\)"
    r"|\x1b\[[0-9;:?<=>]*[ -/]*[@-~]"
    r"|\x1b[()*+][^\n]"
    r"|\x1b[^\[\]]"
)
# C0 controls and DEL, except tab, LF, CR and ESC.
STRAY_CONTROL = r"[\x00-\x08\x0b\x0c\x0e-\x1a\x1c-\x1f\x7f]"


def strip_terminal_escapes(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPE_SEQUENCE, "")


def clean_terminal(text: Column | str) -> Column:
    """Remove escape sequences first, then stray control characters.

    The order matters: BEL ends an OSC sequence, so controls may only be dropped once
    the sequences are gone.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(strip_terminal_escapes(text), STRAY_CONTROL, "")


def _glob_regex(glob: str, classes: bool) -> str:
    """Translate a glob to an anchored Java regex: * is any run (crossing '/'),
    ? is one character, and with classes=True [...] and [!...] are character sets.
    Every other character matches itself."""
    out = []
    i = 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("(?s:.*)")
        elif c == "?":
            out.append("(?s:.)")
        elif c == "[" and classes and glob.find("]", i + 2) != -1:
            end = glob.find("]", i + 2)
            body = glob[i + 1:end]
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            escaped = "".join("\\" + ch if ch in "\\[]^&" else ch for ch in body)
            out.append("[" + ("^" if negate else "") + escaped + "]")
            i = end
        elif c.isalnum():
            out.append(c)
        else:
            out.append("\\Q" + c + "\\E")
        i += 1
    return "^(?:" + "".join(out) + ")$"


def glob_match(value: Column, glob: str) -> Column:
    """Branch-rule glob: whole string, case-sensitive, '*' crosses '/'."""
    return value.rlike(_glob_regex(glob, classes=False))


def fnmatch_match(value: Column, pattern: str) -> Column:
    """fnmatch-style pattern with character sets; '*' crosses '/'."""
    return value.rlike(_glob_regex(pattern, classes=True))
