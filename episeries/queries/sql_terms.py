"""DuckDB SQL expressions for parsing and normalizing values, used by the reference SQL that tests compare against."""

WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def unaccented(text: str) -> str:
    return f"strip_accents(replace({text}, chr(160), ' '))"


def underscored(text: str) -> str:
    return f"regexp_replace({text}, '{WHITESPACE_PATTERN}+', '_', 'g')"


def normalized(text: str) -> str:
    return trimmed(f"lower({unaccented(text)})")


def slug(text: str) -> str:
    return f"case when {trimmed(text)} <> '' then {underscored(normalized(text))} end"


def lookup_key(text: str) -> str:
    return f"replace(lower({unaccented(text)}), ' ', '_')"


def zero_padded(code: str) -> str:
    return f"(repeat('0', greatest(7 - length({trimmed(code)}), 0)) || nullif({trimmed(code)}, ''))"


def number(cell: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trimmed(cell)} as double)"
    return f"case when regexp_full_match({trimmed(cell)}, '{pattern}') and isfinite({value}) then {value} end"


def parse_reading(cell: str) -> str:
    return number(f"replace({cell}, ',', '.')")


def truncated(cell: str) -> str:
    return f"try_cast(trunc({number(cell)}) as bigint)"


def count(cell: str) -> str:
    return f"coalesce({truncated(cell)}, 0)"


def day(
    cell: str,
    pattern: str = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    date_format: str = "%Y-%m-%d",
) -> str:
    text = trimmed(cell)
    return f"case when regexp_full_match({text}, '{pattern}') then try_strptime({text}, '{date_format}')::date end"


def week_start(date: str) -> str:
    return f"date_trunc('week', {date})::date"


def finite_or_null(value: str) -> str:
    return f"case when isfinite({value}) then {value} end"


def json_number(document: str, path: str) -> str:
    is_number = f"json_type({document}, '{path}') in ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"case when {is_number} then json_extract({document}, '{path}')::double end"
