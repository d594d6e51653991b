"""DuckDB reference SQL for the weekly rollups."""

from episeries.operators.reports import DISEASE_COLUMNS
from episeries.queries.sql_terms import (
    count,
    day,
    finite_or_null,
    week_start,
    zero_padded,
    parse_reading,
    slug,
)
from episeries.sources.stations import STATION_MEASURES

# Date spine covering every week from each place's first to its last. Requires a relation named "dated".
WEEK_SPINE = """
select place, unnest(generate_series(min(date), max(date), interval 7 day))::date as date from dated group by place
"""

NOTIFIED_CASES = f"""
select * from (
    select {zero_padded("cod_municipio")} as code, {day("dt_notificacao")} as day, {count("quantidade")} as cases
    from notifications
) where code is not null and day is not null
"""

WEEKLY_BY_CONVENTION = f"""
with notified as ({NOTIFIED_CASES})
select convention, code, date, sum(cases)::bigint as cases from (
    select 'monday_start' as convention, code, {week_start("day")} as date, cases from notified
    union all select 'sunday_end', code, {week_start("day")} + 6, cases from notified
    union all select 'sunday_start', code, {week_start("day + 1")} - 1, cases from notified
) group by all
"""

WEEKLY_DENSE_CASES = f"""
with counted as (
    select {slug("municipality")} as place, {week_start(day("date"))} + 6 as date,
           {", ".join(f"{count(name)} as {name}" for name in DISEASE_COLUMNS)},
           case when count(total_cases) over (partition by file_name) > 0 then {count("total_cases")} end as own_total
    from case_reports
), dated as (select * from counted where place is not null and date is not null)
select place, date, {", ".join(f"coalesce(sum({name}), 0)::bigint as {name}" for name in DISEASE_COLUMNS)},
       coalesce(sum(coalesce(own_total, {" + ".join(DISEASE_COLUMNS)})), 0)::bigint as total_cases
from ({WEEK_SPINE}) left join dated using (place, date) group by place, date
"""

STATION_READINGS = f"""
select * from (
    select {slug("municipio")} as place, station, {day("date")} as date,
           {", ".join(f"{parse_reading(name)} as {name}" for name in STATION_MEASURES)}
    from station_days
) where place is not null and date is not null
"""

WEEKLY_DENSE_WEATHER = f"""
with dated as (select * replace ({week_start("date")} + 6 as date) from ({STATION_READINGS}))
select place, date, coalesce(sum(chuva), 0) as chuva,
       {", ".join(f"avg({name}) as {name}" for name in STATION_MEASURES if name != "chuva")}
from ({WEEK_SPINE}) left join dated using (place, date) group by place, date
"""

WEATHER_WITH_CASES = f"""
select weather.*, coalesce(total_cases, 0) as total_cases, coalesce(dengue_cases, 0) as dengue_cases,
       coalesce(zika_cases, 0) as zika_cases, coalesce(chikungunya_cases, 0) as chikungunya_cases
from ({WEEKLY_DENSE_WEATHER}) weather left join ({WEEKLY_DENSE_CASES}) using (place, date)
"""

CASES_WITH_WEATHER = f"""
select city_id, date, cases, {finite_or_null("temp")} as temp, {finite_or_null("prec")} as prec, {finite_or_null("umid")} as umid
from weekly_cases left join weather_weekly using (city_id, date)
"""
