"""DuckDB reference SQL for the landing queries that do not require parsing file contents."""

CLASSIFY_FILES = """
select path,
       is_csv and (regexp_matches(name, 'sinan|caso|arbovirose', 'i') or name = 'real_data.csv') as is_cases,
       is_csv and (regexp_matches(name, 'weather|inmet|meteo|clima|tempo', 'i')
                   or lower(left(name, -4)) in (select slug from cities)) as is_weather,
       octet_length(content) as size_bytes
from (select *, string_split(path, '/')[-1] as name, ends_with(path, '.csv') as is_csv from landed_files)
where starts_with(path, 'inbox/')
"""
