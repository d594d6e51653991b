"""DuckDB reference SQL for the expected table contents after each load."""

from episeries.operators.reports import DISEASE_COLUMNS
from episeries.queries.responses_sql import ALERTS_BY_CITY, FLATTEN_DAILY_WEATHER
from episeries.queries.sql_terms import (
    count,
    day,
    finite_or_null,
    week_start,
    slug,
    trimmed,
    truncated,
)
from episeries.queries.weekly_sql import STATION_READINGS

_MEASURES = ("temp", "prec", "umid")

ARCHIVE_WEEKS = f"""
with days as (
    select city_id, date as day,
           {", ".join(f"last({m} order by response_id, position) filter ({m} is not null) as {m}" for m in _MEASURES)}
    from ({FLATTEN_DAILY_WEATHER}) where city_id is not null group by all
)
select city_id, {week_start("day")} as date, avg(temp) as temp, sum(prec) as prec, avg(umid) as umid, count(*) as days
from days group by all
"""

# Result of upserting into the weekly weather. The enclosing query must define a relation named "batch".
_MERGED_WEATHER = f"""
select city_id, date, {", ".join(f"coalesce(batch.{m}, {finite_or_null(f'kept.{m}')}) as {m}" for m in _MEASURES)}
from weather_weekly kept full join batch using (city_id, date)
"""

INGEST_ARCHIVE_WEATHER = f"""
with batch as (
    select * from ({ARCHIVE_WEEKS})
    where date between '2020-09-23' and '2025-10-02'
      and city_id in (select id from cities where lat is not null and lon is not null)
) {_MERGED_WEATHER}
"""

UPSERT_WEATHER = f"""
with batch as (
    select id as city_id, {week_start("date")} as date, avg(temp_media) as temp, sum(chuva) as prec, avg(umi_media) as umid
    from ({STATION_READINGS}) join cities on place = slug group by all
) {_MERGED_WEATHER}
"""

INGEST_DISEASE_ALERTS = f"""
select city_id, date, dengue, zika, chik, other,
       coalesce(dengue, 0) + coalesce(zika, 0) + coalesce(chik, 0) + coalesce(other, 0) as total_cases,
       name as source, ingested_at at time zone 'UTC' as ingested_at
from raw_cases left join data_sources on source_id = id
union all
select city_id, date, dengue, zika, chik, null, dengue + zika + chik, 'SINAN', timestamp '2025-10-02 06:00:00'
from ({ALERTS_BY_CITY}) anti join raw_cases using (city_id, date)
"""

UPSERT_CASES = f"""
with writes as (
    select city_id, date, cases, total_cases, null as row_id from weekly_cases
    union all
    select id, {week_start(day("date"))}, {" + ".join(map(count, DISEASE_COLUMNS))}, {truncated("total_cases")}, row_id
    from case_reports join cities on {slug("municipality")} = slug where {day("date")} is not null
)
select city_id, date, last(cases order by row_id nulls first) as cases,
       last(total_cases order by row_id nulls first) filter (total_cases is not null) as total_cases
from writes group by all
"""

EXTEND_CITIES = f"""
with proposed as (
    select {slug("municipality")} as slug, first({trimmed("municipality")} order by row_id) as name
    from case_reports where {trimmed("municipality")} <> '' group by all
)
select slug, id, name, ibge_code, false as is_new from cities
union all
select slug, (select coalesce(max(id), 0) from cities) + row_number() over (order by slug), name, null, true
from proposed anti join cities using (slug)
"""

_KNOWN_CITY = "city_id in (select id from cities)"

SET_UP_STORE = f"""
select 'cities' as name, 'table' as kind, count(*) as row_count from cities
union all select 'sources', 'table', count(*) from data_sources
union all select 'raw_cases', 'table', count(*) from raw_cases
    where {_KNOWN_CITY} and (source_id is null or source_id in (select id from data_sources))
union all select 'raw_weather', 'table', 0
union all select 'weekly_cases', 'table', count(*) from weekly_cases where {_KNOWN_CITY}
union all select 'weather_weekly', 'table', count(*) from weather_weekly where {_KNOWN_CITY}
union all select 'features_weekly', 'table', 0
union all select 'forecasts', 'table', count(*) from forecasts where {_KNOWN_CITY}
union all select 'weekly_cases_legacy', 'view', count(*) from weekly_cases where {_KNOWN_CITY}
union all select 'weather_weekly_legacy', 'view', count(*) from weather_weekly where {_KNOWN_CITY}
"""

ROLL_UP_RAW_CASES = """
with weeks as (
    select city_id, date - dayofweek(date)::int as week,
           sum(coalesce(dengue, 0) + coalesce(zika, 0) + coalesce(chik, 0) + coalesce(other, 0))::bigint as cases,
           count(*) as raw_rows, max(ingested_at at time zone 'UTC') as last_ingested
    from raw_cases group by all
)
select city_id, week as date, cases, cases as total_cases, raw_rows, if(last_ingested < '2024-04-01', 1, 2) as last_run
from weeks
"""
