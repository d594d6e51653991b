"""DuckDB reference SQL for the API response queries."""

from episeries.queries.sql_terms import count, day, json_number, zero_padded, trimmed

_REQUESTS = """
(select unnest(['dengue', 'zika', 'chikungunya']) as disease), (select unnest(range(2020, 2026))::int as year)
"""


def _json_responses(service: str) -> str:
    return f"""
    select response_id, city_id, if(json_valid(body), body, null)::json as doc
    from api_responses where service = '{service}' and status = 200"""


def _measure(array: str) -> str:
    return json_number(f"{array}[position]", "$")


FLATTEN_DAILY_WEATHER = f"""
with arrays as (
    select response_id, city_id, doc ->> '$.daily.time[*]' as times, doc -> '$.daily.temperature_2m_mean[*]' as temps,
           doc -> '$.daily.precipitation_sum[*]' as rains, doc -> '$.daily.relative_humidity_2m_mean[*]' as humidities
    from ({_json_responses("archive")})
), entries as (select *, generate_subscripts(times, 1)::int as position from arrays)
select * from (
    select response_id, position, city_id, {day("times[position]")} as date,
           {_measure("temps")} as temp, {_measure("rains")} as prec, {_measure("humidities")} as umid
    from entries
) where date is not null
"""

SELECT_CATALOG_RESOURCES = f"""
with resources as (select unnest(doc -> '$.result.results[*].resources[*]') as resource from ({_json_responses("catalog")}))
select resource ->> 'url' as url, count(*) as mentions
from resources
where lower(resource ->> 'format') in ('csv', 'text/csv') and (resource ->> 'url') <> ''
  and regexp_matches(lower(resource ->> 'name'), 'semana|município|municipio|se|serie|série')
group by all
"""

ALERT_LINES = rf"""
with newest as (
    select {zero_padded("geocode")} as code, disease, year, regexp_split_to_array(body, '\r?\n') as lines
    from api_responses
    where service = 'alerts' and status = 200 and year between 2020 and 2025 and code is not null
      and disease in ('dengue', 'zika', 'chikungunya')
    qualify row_number() over (partition by code, disease, year order by response_id desc) = 1
), split as (
    select code, disease, year, string_split(lines[1], ',') as header, string_split(unnest(lines[2:]), ',') as cells
    from newest
), named as (
    select code, disease, year, cells[list_position(header, 'data_iniSE')] as date_cell,
           cells[list_position(header, 'SE')] as week_cell, {count("cells[list_position(header, 'casos')]")} as cases
    from split where list_has_all(header, ['data_iniSE', 'SE', 'casos'])
)
select code as geocode, disease, year, {day("date_cell")} as date,
       try_cast({trimmed("week_cell")} as bigint) as se, cases
from named where date is not null and regexp_full_match({trimmed("week_cell")}, '[+-]?[0-9]+')
"""

PIVOT_DISEASE_ALERTS = f"""
select geocode, date, se, sum(if(disease = 'dengue', cases, 0))::bigint as dengue,
       sum(if(disease = 'zika', cases, 0))::bigint as zika,
       sum(if(disease = 'chikungunya', cases, 0))::bigint as chikungunya
from ({ALERT_LINES}) group by all
"""

OBSERVED_WEEKS = f"""
select geocode, date, list(distinct disease order by disease) as diseases from ({ALERT_LINES}) group by all
"""

EPIWEEK_DATES = f"""
with mondays as (select unnest(range(date '1900-01-01', date '2200-01-01', interval 7 day))::date as monday)
select se, date, count(distinct geocode) as places, monday - 1 as iso_date, (monday - 1 - date)::int as days_off
from ({ALERT_LINES}) left join mondays on se = yearweek(monday) group by se, date, monday
"""

PARSED_POLLS = f"""
select poll_id, city, doc is not null as well_formed,
       case when json_type(doc, '$.dt') in ('BIGINT', 'UBIGINT')
            then make_timestamp((doc ->> 'dt')::bigint * 1000000) end as date,
       {json_number("doc", "/main/temp")} as temp, coalesce({json_number("doc", "/rain/1h")}, 0) as rain_1h,
       {json_number("doc", "/main/humidity")} as humidity
from (select *, if(json_valid(payload), payload, null)::json as doc from weather_polls)
"""

REJECTED_POLLS = f"""
select city,
       case when not well_formed then 'malformed_json' when date is null then 'missing_time' else 'missing_measure' end
           as problem,
       count(*) as polls, max(poll_id) as last_poll_id
from ({PARSED_POLLS}) where date is null or temp is null or humidity is null group by all
"""

EXTRACT_MANIFEST = f"""
select id as city_id, disease as subject, make_date(year, 1, 1) as start_date, make_date(year, 12, 31) as end_date,
       {zero_padded("ibge_code")} as geocode, null::double as lat, null::double as lon
from cities, {_REQUESTS} where {trimmed("ibge_code")} <> ''
union all
select id, 'weather', date '2020-09-23', date '2025-10-02', null, lat, lon
from cities where lat is not null and lon is not null
"""

PENDING_ALERT_REQUESTS = f"""
with tried as (
    select * replace ({zero_padded("geocode")} as geocode) from api_responses
    where service = 'alerts' and {trimmed("geocode")} <> ''
), needed as (select * from (select distinct geocode from tried), {_REQUESTS})
select geocode, disease, year, count(response_id) as attempts, last(status order by response_id) as last_status
from needed left join tried using (geocode, disease, year)
group by all having count(*) filter (status = 200) = 0
"""

ALERTS_BY_CITY = f"""
select id as city_id, date, dengue, zika, chikungunya as chik
from ({PIVOT_DISEASE_ALERTS}) join cities on geocode = {zero_padded("ibge_code")}
qualify row_number() over (partition by id, date order by se) = 1
"""

COUNT_REVISIONS = f"""
select *, fresh - coalesce(stored, 0) as difference from (
    select city_id, date, unnest(['dengue', 'zika', 'chikungunya']) as disease,
           unnest([kept.dengue, kept.zika, kept.chik]) as stored,
           unnest([alerts.dengue, alerts.zika, alerts.chik]) as fresh
    from raw_cases kept join ({ALERTS_BY_CITY}) alerts using (city_id, date)
) where fresh <> coalesce(stored, 0)
"""
