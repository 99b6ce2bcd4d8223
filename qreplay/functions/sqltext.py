"""Column expressions over logged SQL text.

Everything here is a built-in Spark expression (regular expressions, array
higher-order functions), so it runs inside the JVM on whole tables without a
Python round trip.  Tokenising regexes use possessive quantifiers so that long
statements (lists of tens of kilobytes) cannot overflow the regex stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qreplay.schemas import BIND_PREFIX

# Whitespace that separates the first word of a statement: space, tab,
# newline, carriage return, form feed and vertical tab.
_WORD = r"[^ \t\n\r\f\x0B]+"

# A single-quoted literal ('' is an escaped quote); unclosed runs to the end.
_LITERAL = r"'[^']*+'?"
# A double-quoted name.
_QUOTED_NAME = r'"[^"]*+"?'
# A block comment, closed by the first */.
_COMMENT = r"/\*(?s:.)*?\*/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst copies an expression wherever a Column is reused, so a bind list
    or a rewritten text referenced several times would be recomputed each
    time (and inside a per-token lambda, once per token).  Mapping a
    one-element array binds it a single time instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def bind_list(detail) -> Column:
    """The detail text when it is a bind list (``parameters: $1 = ...``), else NULL."""
    d = _col(detail)
    return F.when(d.startswith(BIND_PREFIX), d)


def statement_type(text) -> Column:
    """First whitespace-delimited word, lower-cased; NULL for a blank text."""
    return F.nullif(F.lower(F.regexp_extract(_col(text), _WORD, 0)), F.lit(""))


def without_explain(statement) -> Column:
    """The statement without one leading ``EXPLAIN `` (case-sensitive)."""
    s = _col(statement)
    return F.when(s.startswith("EXPLAIN "), s.substr(F.lit(9), F.length(s))).otherwise(s)


def error_signature(output) -> Column:
    """Error text with quoted object names removed.

    Take the first line, split it at double quotes into f1, f2, f3, ... and
    keep f1 followed by f3.  An empty first line or NULL output gives NULL.
    """
    first = F.substring_index(_col(output), "\n", 1)
    parts = F.split(first, '"', -1)
    sig = F.concat(F.get(parts, 0), F.coalesce(F.get(parts, 2), F.lit("")))
    return F.when(first != "", sig)


# --- bind values -----------------------------------------------------------

# One "$n = value" item of a bind list; the value is a quoted literal or NULL.
_BIND_ITEM = r"\$\d+ = ('[^']*+(?:''[^']*+)*+'|NULL)"


def extract_parameters(detail) -> Column:
    """Bind values of a ``parameters: $1 = ...`` detail, element k-1 holding $k.

    A quoted value has its quotes undone (``''`` is one quote); the word NULL
    gives a NULL element.  A detail that is not a bind list gives NULL.
    """
    d = _col(detail)
    raw = F.regexp_extract_all(d, F.lit(_BIND_ITEM), 1)
    values = F.transform(
        raw,
        lambda v: F.when(v == "NULL", F.lit(None).cast("string")).otherwise(
            F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit("''"), F.lit("'"))
        ),
    )
    return F.when(d.startswith(BIND_PREFIX), values)


def _quote_value(v: Column) -> Column:
    return F.when(v.isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit("'"), F.replace(v, F.lit("'"), F.lit("''")), F.lit("'"))
    )


def bind_parameters(text, detail) -> Column:
    """Substitute logged bind values into a statement.

    Each ``$k`` (all following digits) outside single-quoted literals,
    double-quoted names and block comments becomes value k as a quoted literal
    (inner quotes doubled) or NULL.  A placeholder without a value stays.
    """
    t = _col(text)
    tokens = F.regexp_extract_all(
        t, F.lit(rf"{_LITERAL}|{_QUOTED_NAME}|{_COMMENT}|\$\d++|[^'\"/$]++|[/$]"), 0
    )

    def bind_with(params: Column) -> Column:
        def swap(tok: Column) -> Column:
            k = tok.substr(F.lit(2), F.length(tok)).try_cast("bigint")
            has_value = tok.rlike(r"^\$\d+$") & (k >= 1) & (k <= F.size(params))
            return F.when(has_value, _quote_value(F.element_at(params, k.cast("int")))).otherwise(tok)

        # Only texts with a placeholder and a bind list need tokenising.
        needs_binding = t.contains("$") & (F.size(params) > 0)
        return F.when(needs_binding, F.array_join(F.transform(tokens, swap), "")).otherwise(t)

    return _let(F.coalesce(extract_parameters(detail), F.array().cast("array<string>")), bind_with)


def bind_parameters_compat(text, detail) -> Column:
    """Bind values with the legacy textual rules (for matching older results).

    Values are every ``= '...'`` match of the detail (up to the next quote, not
    crossing a newline); then for i = 1, 2, ... every ``$i`` in the current text
    is replaced by value i in quotes, unescaped.  No bind list leaves the text.
    """
    t = _col(text)
    d = _col(detail)

    def fold(values: Column) -> Column:
        folded = F.aggregate(
            F.sequence(F.lit(1), F.size(values)),
            t,
            lambda acc, i: F.replace(
                acc,
                F.concat(F.lit("$"), i.cast("string")),
                F.concat(F.lit("'"), F.element_at(values, i), F.lit("'")),
            ),
        )
        return F.when(d.startswith(BIND_PREFIX) & (F.size(values) > 0), folded).otherwise(t)

    return _let(F.regexp_extract_all(d, F.lit(r"= '([^'\n]*)'"), 1), fold)


# --- comments --------------------------------------------------------------


def strip_comments(text) -> Column:
    """Replace every block comment that starts outside a literal by one space.

    A comment ends at the first following ``*/``; an unclosed ``/*`` and
    everything after it stay, as do ``--`` comments.  ``text`` is referenced
    twice, so pass a column rather than an expensive expression.
    """
    t = _col(text)
    tokens = F.regexp_extract_all(t, F.lit(rf"{_LITERAL}|{_COMMENT}|[^'/]++|/"), 0)
    stripped = F.array_join(
        F.transform(tokens, lambda tok: F.when(tok.startswith("/*"), F.lit(" ")).otherwise(tok)),
        "",
    )
    # Only texts that contain a comment opener need tokenising.
    return F.when(t.contains("/*"), stripped).otherwise(t)


def strip_comments_compat(text) -> Column:
    """Remove a comment with the legacy textual rule (for matching older results).

    With s and e the first positions (0-based) of ``/*`` and ``*/``, keep the
    characters before s-1 and those from e+2 on.  Literals are ignored and e may
    precede s; if either marker is absent the text is unchanged.
    """
    t = _col(text)
    s = F.instr(t, "/*")  # 1-based, 0 when absent
    e = F.instr(t, "*/")
    head = F.when(s >= 2, t.substr(F.lit(1), s - 2)).otherwise(F.lit(""))
    tail = t.substr(e + 2, F.length(t) + 1)
    return F.when((s > 0) & (e > 0), F.concat(head, tail)).otherwise(t)


def code_only(text) -> Column:
    """The text without what is not code: every comment (``/* */`` or ``--``)
    becomes a blank, and every single-quoted literal a quote and a blank.  An
    unclosed ``/*`` is no comment."""
    return F.regexp_replace(_col(text), r"(')[^']*+'?+|(?s:/\*.*?\*/)|--[^\n]*+", "$1 ")


def code_words(text) -> Column:
    """The different words of a text's code in lower case, sorted: its names and
    keywords, as runs of letters, digits and underscores that start with no digit."""
    words = F.regexp_extract_all(code_only(text), F.lit(r"(?<![\p{L}\p{N}_])[\p{L}_][\p{L}\p{N}_]*+"), 0)
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def code_template(text) -> Column:
    """The text without comments, with ``?`` for literals, placeholders, numbers
    and lists of them, in lower case and with single blanks."""
    literals = F.regexp_replace(_col(text), r"(')[^']*+(?:''[^']*+)*+'?+|(?s:/\*.*?\*/)|--[^\n]*+", "$1 ")
    values = F.regexp_replace(literals, r"' |\$[0-9]++|(?<![\p{L}\p{N}_])[0-9]++(?:\.[0-9]++)?(?![\p{L}_])", "?")
    lists = F.regexp_replace(values, r"\?(?:\s*+,\s*+\?)++", "?")
    return F.lower(F.trim(F.regexp_replace(lists, r"\s++", " ")))


# --- SIMILAR TO ------------------------------------------------------------

# Pattern tokens: an escape pair, a bracket expression, or one character.
_SIMILAR_TOKEN = r"(?s)\\.?|\[[^\]]*+\]|."
# Characters that are regex operators in SIMILAR TO and pass through unchanged.
_SIMILAR_OPERATORS = ["|", "(", ")", "*", "+", "?", "{", "}"]


def similar_to_regex(pattern) -> Column:
    """Translate an SQL ``SIMILAR TO`` pattern into an anchored Java regex.

    ``%`` is any string (newlines too) and ``_`` any one character;
    ``| ( ) * + ? {m,n} [...]`` keep their regex meaning; a backslash makes the
    next character literal except ``\\d`` and ``\\w``; every other character,
    ``.``, ``^`` and ``$`` included, is literal.  The pattern must match the
    whole text.  NULL gives NULL.
    """
    p = _col(pattern)
    tokens = F.regexp_extract_all(p, F.lit(_SIMILAR_TOKEN), 0)

    def literal(ch: Column) -> Column:
        return F.when(ch.rlike(r"^[\\^$.|?*+()\[\]{}]$"), F.concat(F.lit("\\"), ch)).otherwise(ch)

    def convert(tok: Column) -> Column:
        return (
            F.when(tok == "%", F.lit(".*"))
            .when(tok == "_", F.lit("."))
            .when(tok.isin("\\d", "\\w"), tok)
            .when(tok == "\\", F.lit("\\\\"))
            .when(tok.startswith("\\"), literal(tok.substr(2, 1)))
            .when(tok.startswith("[") & (F.length(tok) > 1), tok)
            .when(tok.isin(*_SIMILAR_OPERATORS), tok)
            .otherwise(literal(tok))
        )

    body = F.array_join(F.transform(tokens, convert), "")
    return F.when(p.isNotNull(), F.concat(F.lit("(?s)\\A(?:"), body, F.lit(")\\z")))


def similar_to(text, pattern) -> Column:
    """``text SIMILAR TO pattern`` for a pattern column or literal: whole-string
    match after translation (see ``similar_to_regex``)."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.regexp_like(_col(text), similar_to_regex(pat))


def parse_run_time(text, run_stamp: bool = False) -> Column:
    """A spool time stamp as a local timestamp: ``yyyyMMdd HH:mm:ss`` for
    statements, ``yyyyMMdd  HH:mm:ss`` (two spaces) for the run stamp."""
    from qreplay.schemas import RUN_STAMP_FORMAT, STATEMENT_TIME_FORMAT

    return F.to_timestamp_ntz(_col(text), F.lit(RUN_STAMP_FORMAT if run_stamp else STATEMENT_TIME_FORMAT))


def format_run_time(ts, run_stamp: bool = False) -> Column:
    """The inverse of ``parse_run_time``.

    Cut from the timestamp's text: formatting one without a zone would send it
    through the session's, which has no hour for some of them."""
    text = _col(ts).cast("string")
    day = F.replace(F.substring(text, 1, 10), F.lit("-"), F.lit(""))
    return F.concat(day, F.lit("  " if run_stamp else " "), F.substring(text, 12, 8))


def glob_regex(glob: str) -> str:
    """Anchored regex for a file-name glob: ``*`` any run, ``?`` one character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum():
            out.append(ch)
        else:
            out.append("\\" + ch if ord(ch) < 128 else ch)
    return "(?s)\\A" + "".join(out) + "\\z"
