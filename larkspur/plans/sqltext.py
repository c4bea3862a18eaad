"""SQL fragments shared by the DuckDB statements that state the jobs' answers."""

# Trim leading and trailing whitespace, as functions.text.strip_ws does.
TRIM = r"regexp_replace({0}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"
# Split on a literal separator without trailing empty fields, as functions.text.java_split.
JSPLIT = r"string_split(regexp_replace({0}, '({1})+$', ''), '{2}')"
WS_RUN = r"[\s\p{Z}\x{85}]+"
NOT_WS = r"[^\s\p{Z}\x{85}]"


def trim(expr: str) -> str:
    return TRIM.format(expr)


def jsplit(expr: str, sep: str) -> str:
    escaped = "\\" + sep if sep in "|.+*?()[]{}^$\\" else sep
    return JSPLIT.format(expr, escaped, sep)
