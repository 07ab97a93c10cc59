"""Pieces of DuckDB SQL that the statements beside the queries share."""

from viewlytics.schema import (
    HEADER_MAPPING,
    MISSING_MARKERS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    VIEW_COLUMNS,
)

KEY_COLUMN_LIST = "user_id, session_id, event_type"
VIEW_COLUMN_LIST = ", ".join(VIEW_COLUMNS)
EPOCH = "TIMESTAMP '1970-01-01'"
IS_KNOWN_DEVICE = "session_id NOT IN ('unknown', '0')"
IS_ON_TIME = "received_at BETWEEN event_time AND event_time + INTERVAL 24 HOURS"
EXPECTED_HEADERS = str(list(HEADER_MAPPING))


def render_per_column(template: str, columns=VIEW_COLUMNS, joiner: str = ", ") -> str:
    """``template`` once per column, with the column's name in place of ``@``."""
    return joiner.join(template.replace("@", column) for column in columns)


def title_case(text: str) -> str:
    """The text with each run of cased letters capitalised."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    runs = f"regexp_extract_all({text}, '[{cased}]+|[^{cased}]+')"
    joined = f"array_to_string(list_transform({runs}, lambda w: upper(w[1]) || lower(w[2:])), '')"
    return f"CASE WHEN {text} = '' THEN '' ELSE {joined} END"


def parse_minute_timestamp(text: str) -> str:
    return _time(text, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?", "%m/%d/%Y %H:%M")


def parse_second_timestamp(text: str) -> str:
    return _time(text, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?", "%m/%d/%Y %H:%M:%S")


def parse_iso_timestamp(text: str) -> str:
    return _time(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")


def any_time(text: str) -> str:
    """The time that the text names in any export format, else null."""
    return f"coalesce({parse_minute_timestamp(text)}, {parse_second_timestamp(text)}, {parse_iso_timestamp(text)})"


def _time(text: str, shape: str, pattern: str) -> str:
    matches = f"regexp_full_match({text}, '{shape}') AND NOT contains({text}, '0000')"
    return f"CASE WHEN {matches} THEN try_strptime({text}, '{pattern}') END"


def is_integer(text: str) -> str:
    return f"regexp_full_match({text}, '-?[0-9]{{1,18}}')"


def is_number(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def truncated(text: str, overflow: int = 0) -> str:
    """Number text cut toward zero; other text gives 0."""
    whole = f"try_cast(trunc(try_cast(trim({text}) AS DECIMAL(38, 18))) AS BIGINT)"
    return f"CASE WHEN {is_number(text)} THEN coalesce({whole}, {overflow}) ELSE 0 END"


def null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END"


def within_load_limits(*texts: str) -> str:
    """Whether both numbers and the given texts fit a typed table."""
    checks = [f"{name} BETWEEN -2147483648 AND 2147483647" for name in NUMERIC_COLUMNS]
    checks += [f"length({name}) <= 255" for name in texts]
    return " AND ".join(f"coalesce({check}, true)" for check in checks)


def with_event_time(rows: str) -> str:
    """The rows with ``event_time`` read from ``start_watching``."""
    return f"(SELECT *, {any_time('start_watching')} AS event_time FROM {rows})"


def fill_defaults(rows: str) -> str:
    """The rows with missing text as ``unknown``, and missing or negative numbers as 0."""
    texts = render_per_column("coalesce(@, 'unknown') AS @", TEXT_COLUMNS)
    numbers = render_per_column("greatest(@, 0) AS @", NUMERIC_COLUMNS)
    return f"(SELECT * REPLACE ({texts}, {numbers}) FROM {rows})"


def with_location(rows: str) -> str:
    """The rows with title-cased places and their ``location``."""
    places = f"SELECT * REPLACE ({render_per_column(title_case('@') + ' AS @', ['province', 'city'])}) FROM {rows}"
    return f"(SELECT *, province || ', ' || city AS location FROM ({places}))"


def latest(rows: str, ties: str) -> str:
    """The latest row per user, device and title."""
    order = (
        f"PARTITION BY {KEY_COLUMN_LIST} ORDER BY event_time DESC NULLS FIRST, {ties}"
    )
    return f"(SELECT * FROM {rows} QUALIFY row_number() OVER ({order}) = 1)"


def coerce_types(rows: str, overflow: int = 0) -> str:
    """Damaged rows with their numbers and time forced into their types."""
    numbers = render_per_column(truncated("@", overflow) + " AS @", NUMERIC_COLUMNS)
    time = f"coalesce({parse_minute_timestamp('start_watching')}, {EPOCH})"
    return f"(SELECT * REPLACE ({numbers}), {time} AS event_time FROM {rows})"


def build_audience_summaries(fact: str) -> str:
    """Both audience summaries of a fact table, one below the other."""
    users = "count(DISTINCT user_id) AS user_count"
    summary = f"SELECT '@' AS summary, @ AS label, {users} FROM {fact} GROUP BY @"
    return (
        f"({render_per_column(summary, ['province', 'content_type'], ' UNION ALL ')})"
    )


def _fields(line: str, field: str, text: str) -> str:
    raw = f"regexp_extract_all({line} || ',', '({field}),', 1)"
    well_quoted = f"regexp_full_match({line} || ',', '(({field}),)*')"
    return f"CASE WHEN {well_quoted} THEN list_transform({raw}, lambda f: {text}) END"


def parse_csv_fields(line: str) -> str:
    """The fields of a line with doubled quotes; null if it is badly quoted."""
    text = """CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return _fields(line, r'"(?:[^"]|"")*"|[^",][^,]*|', text)


def parse_escaped_csv_fields(line: str) -> str:
    """The fields of a line that may use backslashes too; null if it is badly quoted."""
    text = r"""CASE WHEN f[1] = '"' THEN regexp_replace(f[2:-2], '\\(.)|"(")', '\1\2', 'g')
               ELSE regexp_replace(f, '\\(.)', '\1', 'g') END"""
    return _fields(line, r'"(?:[^"\\]|""|\\.)*"|(?:[^",\\]|\\.)(?:[^,\\]|\\.)*|', text)


def map_fields_by_position(fields: str) -> str:
    """A list of fields as the nine columns."""
    values = [
        f"{null_if_missing(f'{fields}[{i}]')} AS {c}"
        for i, c in enumerate(VIEW_COLUMNS, 1)
    ]
    return ", ".join(values)


def parse_export_records(files: str) -> str:
    """The records of the main export with their faults, bound by the ``names`` of ``files``."""
    by_header = ", ".join(
        null_if_missing(f"fields[list_position(names, '{header}')]") + f" AS {column}"
        for header, column in HEADER_MAPPING.items()
    )
    bad_number = render_per_column("NOT " + is_integer("@"), NUMERIC_COLUMNS, " OR ")
    return f"""(
        SELECT * REPLACE ({render_per_column("try_cast(@ AS BIGINT) AS @", NUMERIC_COLUMNS)}),
               CASE WHEN fields IS NULL THEN 'bad_quotes'
                    WHEN len(fields) > len(names) THEN 'too_many_fields'
                    WHEN {bad_number} THEN 'bad_number' END AS reason
        FROM (
            SELECT *, {by_header}
            FROM (SELECT *, {parse_csv_fields("line")} AS fields FROM export_lines)
            JOIN {files} USING (file_id)
            WHERE line_no <> 1 AND trim(line, ' ') <> ''
        )
    )"""


def inferred_type() -> str:
    return """CASE WHEN filled_count = 0 THEN 'empty'
              WHEN integer_count = filled_count THEN 'integer'
              WHEN number_count = filled_count THEN 'number' ELSE 'text' END"""


TOKENS = """list_filter(regexp_extract_all(user_id, '"[^"]*"|[^",]+'), lambda t: t <> '""')"""

EVENTS = with_event_time("view_events")
DISTINCT_EVENTS = with_event_time("(SELECT DISTINCT * FROM view_events)")
ACCOUNT_VIEWS = f"(SELECT * FROM {EVENTS} WHERE user_id > 0 AND event_time IS NOT NULL)"
CLEAN_EVENTS = with_location(fill_defaults(EVENTS))
LATEST_EVENTS = latest(CLEAN_EVENTS, "content_type, device_type, province, city")

EXPORT_FILES = f"""(
    SELECT file_id, coalesce({parse_csv_fields("header")}, []) AS names, record_count
    FROM (
        SELECT file_id, max(line) FILTER (line_no = 1 AND trim(line, ' ') <> '') AS header,
               count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS record_count
        FROM export_lines GROUP BY file_id
    )
)"""

EXPORT_RECORDS = parse_export_records(EXPORT_FILES)

DAMAGED_RECORDS = f"""(
    SELECT file_id, line_no, {map_fields_by_position("fields")}
    FROM (SELECT *, {parse_escaped_csv_fields("line")} AS fields FROM damaged_lines)
    WHERE line_no <> 1 AND trim(line, ' ') <> '' AND len(fields) <= 9
)"""

_RECOVERED_COLUMNS = ", ".join(
    f"""CASE WHEN len(tokens) >= 9 THEN trim(tokens[{i}], '"') ELSE {column} END AS {column}"""
    for i, column in enumerate(VIEW_COLUMNS, 1)
)
RECOVERED_ROWS = f"""(
    SELECT row_id, {_RECOVERED_COLUMNS}, coalesce(len(tokens) >= 9, false) AS recovered
    FROM (SELECT *, {TOKENS} AS tokens FROM damaged_rows)
)"""
