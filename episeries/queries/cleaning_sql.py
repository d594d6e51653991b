"""DuckDB reference SQL for the cleaning queries."""

from episeries.queries.sql_terms import (
    WHITESPACE_PATTERN,
    count,
    day,
    normalized,
    lookup_key,
    zero_padded,
    slug,
    trimmed,
    unaccented,
    underscored,
)

_SLASH_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_SANITIZED_DATE = "regexp_replace(date, '[^0-9W-]', '', 'g')"

PLACE_KEYS = f"""
select distinct municipality,
       {lookup_key("municipality")} as lookup_key,
       lower({underscored(unaccented("municipality"))}) as url_key,
       regexp_replace({underscored(trimmed(unaccented("municipality")))}, '[^A-Za-z0-9_]', '', 'g') as file_key,
       regexp_replace({normalized("municipality")}, '{WHITESPACE_PATTERN}+', ' ', 'g') as header_key,
       {normalized("municipality")} as match_key
from case_reports where municipality is not null
"""

DISPLAY_NAMES = rf"""
with spellings as (
    select municipality, count(*) as row_count,
           replace(regexp_replace({trimmed("nfc_normalize(municipality)")}, '{WHITESPACE_PATTERN}+', ' ', 'g'), '_', ' ') as spaced
    from case_reports where {trimmed("municipality")} <> '' group by municipality
), runs as (
    select *, unnest(pieces) as run, generate_subscripts(pieces, 1) as n
    from (select *, regexp_extract_all(spaced, '\pL+|\PL+') as pieces from spellings)
)
select municipality, string_agg(upper(run[1]) || lower(run[2:]), '' order by n) as display_name, row_count
from runs group by municipality, row_count
"""

CLEAN_DATES = f"""
with readings as (
    select row_id, file_name, {day("date")} as iso, {day(_SANITIZED_DATE)} as salvaged,
           {day("date", _SLASH_DATE_PATTERN, "%m/%d/%Y")} as by_month, {day("date", _SLASH_DATE_PATTERN, "%d/%m/%Y")} as by_day
    from case_reports
), voted as (
    select *, avg((coalesce(iso, by_month) is null)::int) over (partition by file_name) > 0.5 as day_first from readings
)
select row_id, file_name, day_first, coalesce(iso, if(day_first, by_day, by_month), salvaged) as date from voted
"""

DERIVE_TOTALS = f"""
with counts as (
    select row_id, file_name, {count("dengue_cases")} as dengue, {count("zika_cases")} as zika,
           {count("chikungunya_cases")} as chik, {count("febre_amarela_cases")} as fever, {count("total_cases")} as own
    from case_reports
)
select row_id, dengue as dengue_cases, zika as zika_cases, chik as chikungunya_cases, fever as febre_amarela_cases,
       dengue + zika + chik + fever as disease_sum,
       sum(own) over (partition by file_name) = 0 as derived,
       if(derived, disease_sum, own) as total_cases
from counts
"""

FILTER_PLACES = f"""
select * from (
    select row_id, municipality,
           municipality in (select name from cities) as by_name,
           {slug("municipality")} in (select slug from cities) as by_slug,
           {normalized("municipality")} in (select {normalized("name")} from cities) as by_folded_name
    from case_reports where {trimmed("municipality")} <> ''
) where by_name or by_slug or by_folded_name
"""

MATCH_CODES = f"""
with codes as (
    select coalesce({trimmed("cod_municipio")}, '') as code, {zero_padded("cod_municipio")} as padded, count(*) as row_count
    from notifications group by all
), known as (
    select id, {trimmed("ibge_code")} as own, {zero_padded("ibge_code")} as padded from cities
    where {trimmed("ibge_code")} <> ''
)
select code, id as city_id,
       case when id is null then 'none' when codes.padded = known.padded then 'padded'
       else 'substring' end as match_kind,
       row_count
from codes left join known on codes.padded = known.padded or contains(code, own)
"""

RESOLVE_PLACES = f"""
select request, coalesce(min(name), request) as resolved, count(name) > 0 as found
from (select distinct municipality as request from case_reports where municipality is not null)
left join (select name from cities where id in (select city_id from weekly_cases))
    on {lookup_key("request")} = {lookup_key("name")}
group by request
"""

ATTACH_IDS = """
select *, city_id is null as rejected from (
    select row_id,
           (select min(id) from cities where name = municipality) as city_id,
           (select id from data_sources where name = source) as source_id
    from case_reports
)
"""

CHECK_CONSTRAINTS = f"""
with staged as (select row_id, {slug("municipality")} as place, {day("date")} as day, source from case_reports)
select row_id, 'city_not_null' as rule from staged where place is null
union all select row_id, 'date_not_null' from staged where day is null
union all select row_id, 'city_reference' from staged anti join cities on place = slug where place is not null
union all select row_id, 'source_reference' from staged anti join data_sources on source = name where source is not null
union all select row_id, 'primary_key' from staged where place is not null and day is not null
    qualify row_number() over (partition by place, day order by row_id) > 1
"""
