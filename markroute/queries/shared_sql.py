"""Common table expressions and SQL fragments shared by the DuckDB reference queries."""

import unicodedata

# Each script's digits are consecutive code points from its zero. Derived independently of the parser under test.
_ZERO_CODE_POINTS = [
    code_point
    for code_point in range(0x10000)
    if unicodedata.decimal(chr(code_point), None) == 0
]
_UNICODE_DIGITS = "".join(
    chr(zero + digit) for zero in _ZERO_CODE_POINTS for digit in range(10)
)
_ASCII_DIGITS = "0123456789" * len(_ZERO_CODE_POINTS)


def is_integer_sql(expr: str) -> str:
    return rf"(regexp_full_match({expr}, '[+-]?\p{{Nd}}+') AND NOT regexp_matches({expr}, '[^\x{{0}}-\x{{FFFF}}]'))"


def parse_int_sql(expr: str) -> str:
    ascii_expr = f"translate({expr}, '{_UNICODE_DIGITS}', '{_ASCII_DIGITS}')"
    return f"""TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN {expr}
        WHEN {is_integer_sql(expr)} THEN {ascii_expr} END AS INTEGER)"""


ROUTE_OF_MARK = """CASE WHEN mark IN (1, 2, 3) THEN 'low_mark' WHEN mark IN (4, 5) THEN 'high_mark'
    WHEN mark IS NULL THEN 'invalid' ELSE 'unmatched' END"""

ROUTED_LOG_LINE = """'The customer was "' || coalesce(satisfaction, 'null') || '" ' ||
    CASE route WHEN 'low_mark' THEN ':(' WHEN 'high_mark' THEN ':)' END"""

WORD_OF_MARK = "CASE mark WHEN 1 THEN 'one' WHEN 2 THEN 'two' WHEN 3 THEN 'three' END"

# "deliveries" and "routed" include redeliveries; "messages" and "grades" are deduplicated.
WITH_MESSAGES = f"""
WITH parsed AS (SELECT *, {parse_int_sql("payload")} AS mark FROM grade_messages),
deliveries AS (SELECT *, {ROUTE_OF_MARK} AS route FROM parsed),
labelled AS (SELECT deliveries.*, satisfaction FROM deliveries LEFT JOIN mark_scale USING (mark)),
routed AS (SELECT * FROM labelled WHERE mark BETWEEN 1 AND 5),
messages AS (SELECT DISTINCT * FROM deliveries),
grades AS (SELECT * FROM messages WHERE mark BETWEEN 1 AND 5)"""

WITH_CARDS = f"""
WITH labelled AS (SELECT stored_marks.*, satisfaction FROM stored_marks LEFT JOIN mark_scale USING (mark)),
routed AS (SELECT *, {ROUTE_OF_MARK} AS route FROM labelled WHERE mark BETWEEN 1 AND 5)"""

STORED_LABELS = """stored_labels AS (
    SELECT 'low_mark' AS route, mark FROM low_mark UNION ALL SELECT 'high_mark', mark FROM high_mark)"""

STORED_ROWS = """stored_rows AS (
    SELECT 'low_mark' AS route, * FROM routed_low UNION ALL SELECT 'high_mark', * FROM routed_high)"""

WINNING_RULES = """winning_rules AS (
    SELECT rule_set, mark, route, rule_id FROM (SELECT *, unnest(marks) AS mark FROM route_rules)
    QUALIFY row_number() OVER (PARTITION BY rule_set, mark ORDER BY priority, rule_id) = 1)"""
