"""Column expressions for lexical validation of SQL text. The SQL is never parsed or executed here."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
# Substrings that read or write server files. They are rejected anywhere, even inside quotes or comments.
FORBIDDEN_TEXT = ("INTO OUTFILE", "PG_READ_FILE", "PG_WRITE_FILE", "COPY ", "\\COPY")
# Keywords that modify data.
WRITE_KEYWORDS = ("INSERT", "UPDATE", "DELETE", "MERGE", "DROP", "TRUNCATE", "INTO")

# These patterns behave the same in Java and Python. As in standard SQL, a backslash is not an escape character.
COMMENT_PATTERN = r"--[^\r\n]*+|/\*(?s:.*?)\*/"
QUOTED_PATTERN = r"""'[^']*+'|"[^"]*+\""""

_TERMINATED_PATTERN = (
    rf"""\A(?>[^'"/-]++|{COMMENT_PATTERN}|{QUOTED_PATTERN}|/(?!\*)|-)*+\z"""
)
# Values that the parser validates: typed literals, sample sizes, type parameters, and long or suffixed numbers.
_CHECKED_LITERALS_PATTERN = (
    r"(?i)\b(?:date|time|timestamp|timestamp_[ln]tz|interval|escape|tablesample|buckets?|dec|decimal|numeric|char"
    r"|character|varchar)\b|\b[rx]\s*+['/-]|[0-9]{10}|\b[0-9]++\.?[a-z]|`"
)
_FORBIDDEN_PATTERN = "(?i)" + "|".join(map(re.escape, FORBIDDEN_TEXT))
_WRITE_KEYWORD_PATTERN = rf"(?i)(?<!\w)(?:{'|'.join(WRITE_KEYWORDS)})(?!\w)"


def strip_comments_and_literals(sql: Column) -> Column:
    """Replace each comment with a space and reduce each quoted string to its opening quote."""
    return F.regexp_replace(
        sql, rf"""{COMMENT_PATTERN}|(?=(['"]))(?:{QUOTED_PATTERN})""", " $1"
    )


def shape(sql: Column) -> Column:
    """Replace literals with placeholders unless their values can affect parsing. The result parses like the input."""
    stripped = F.regexp_replace(
        sql,
        rf"""{COMMENT_PATTERN}|(?=(['"]))(?:(?:'[^']*+')++|(?:"[^"]*+")++)""",
        " $1$1 ",
    )
    numbers_masked = F.regexp_replace(
        F.regexp_replace(stripped, r"\b[0-9]++\b", "1"), r"\s++", " "
    )
    lists_collapsed = F.regexp_replace(
        numbers_masked, r"\( ?(1|'')(?: ?, ?\1)++ ?\)", "($1, $1)"
    )
    normalized = F.trim(F.regexp_replace(lists_collapsed, r"""(['"])\1""", "$1x$1"))
    return F.when(stripped.rlike(_CHECKED_LITERALS_PATTERN), sql).otherwise(normalized)


def split_statements(sql: str) -> list[str]:
    """Split SQL text into statements, removing comments."""
    uncommented = re.sub(
        f"({QUOTED_PATTERN})|{COMMENT_PATTERN}",
        lambda match: match.group(1) or " ",
        sql,
    )
    return [
        statement
        for statement in re.findall(f"(?:{QUOTED_PATTERN}|[^;])++", uncommented)
        if statement.strip()
    ]


def has_closed_delimiters(sql: Column) -> Column:
    """Return whether all quotes and block comments are closed."""
    return sql.rlike(_TERMINATED_PATTERN)


def verdict(sql: Column, stripped_sql: Column) -> Column:
    """Return 'ok' for a single read-only query, otherwise the first rejection reason.

    ``stripped_sql`` must be the output of :func:`strip_comments_and_literals` where :func:`has_closed_delimiters` is
    true, and null otherwise.
    """
    return (
        F.when(sql.isNotNull() & stripped_sql.isNull(), "unclosed")
        .when(sql.isNull() | ~stripped_sql.rlike(r"[^\s;]"), "empty")
        .when(~stripped_sql.rlike(r"\A[\s;]*+[^;]*+[\s;]*+\z"), "multiple")
        .when(
            ~stripped_sql.rlike(r"(?i)\A[\s;]*+[\s(]*+(?:select|with)(?!\w)"),
            "not_select",
        )
        .when(sql.rlike(_FORBIDDEN_PATTERN), "keyword")
        .when(stripped_sql.rlike(_WRITE_KEYWORD_PATTERN), "writes")
        .otherwise(OK)
    )
