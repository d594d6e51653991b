"""DuckDB reference SQL for the serving queries."""

from episeries.queries.sql_terms import (
    finite_or_null,
    lookup_key,
    unaccented,
    underscored,
)

# Aggregates over rows with "cases" and "recency" columns, followed by the metrics derived from them.
LATEST_COUNTS = """
count(*) as points, max(date) as last_date, max(cases) filter (recency = 1) as last_cases,
coalesce(max(cases) filter (recency = 2), 0) as previous_cases,
floor(avg(cases) filter (recency <= 4) + 0.5)::bigint as ma4
"""
CHANGE_PCT = """
if(previous_cases = 0, if(last_cases > 0, 100, 0), 100 * (last_cases - previous_cases) / previous_cases) + 0.0
"""
TREND = f"case when {CHANGE_PCT} > 5 then 'alta' when {CHANGE_PCT} < -5 then 'queda' else 'estável' end"

RANKED_WEEKS = """
select city_id, date, row_number() over (partition by city_id order by date desc)::int as recency,
       coalesce(cases, 0) as cases
from weekly_cases
"""

LIST_PLACES = f"""
select name as city, row_number() over (order by name) as position, lower({underscored(unaccented("name"))}) as url_key
from (select distinct name from cities where id in (select city_id from weekly_cases))
"""

PLACE_SERIES = f"""
with resolved as (
    select request, id as city_id, name
    from (select distinct city as request from weather_polls)
    join cities on {lookup_key("request")} = {lookup_key("name")}
    where id in (select city_id from weekly_cases)
    qualify row_number() over (partition by request order by name, id) = 1
)
select request, date, row_number() over (partition by request order by date)::int as position, name as city, cases
from resolved join weekly_cases using (city_id)
"""

DASHBOARD_KPIS = f"""
with kept as (
    select * from ({RANKED_WEEKS}), (values ('6m', 6), ('12m', 12), ('24m', 24), ('all', null)) periods(period, months)
    qualify months is null or date >= max(date) over (partition by city_id) - to_months(months)
), figures as (select city_id, period, {LATEST_COUNTS} from kept group by all
), rounded as (
    select *, if(previous_cases = 0, if(last_cases > 0, 1000, 0),
                 (2000 * abs(last_cases - previous_cases) + abs(previous_cases)) // (2 * abs(previous_cases))) as tenths
    from figures
)
select city_id, period, points, last_cases, previous_cases, {CHANGE_PCT} as change_pct,
       case sign(change_pct) when 1 then 'up' when -1 then 'down' end as direction, {TREND} as trend,
       concat(case sign(change_pct) when 1 then '+' when -1 then '-' end, tenths // 10, '.', tenths % 10, '%')
       as change_text,
       ma4
from rounded
"""

LAST_52_WEEKS = f"select * from ({RANKED_WEEKS}) where recency <= 52"

EXPORT_SERIES = f"""
with kept as (
    select city_id, date, coalesce(cases, 0) as cases, {finite_or_null("temp")} as temp
    from weekly_cases left join weather_weekly using (city_id, date)
    qualify date >= max(date) over (partition by city_id) - interval 12 month
)
select *, floor(avg(cases) over (partition by city_id order by date rows 3 preceding) + 0.5)::bigint as ma4 from kept
"""

NAIVE_FORECAST = f"""
select city_id, date as last_date, 'naive_repeat_last' as model, repeat([cases], 12) as prediction_weeks,
       'very_low' as confidence
from ({RANKED_WEEKS}) where recency = 1
"""

LOG_FORECASTS = f"""
with logged as (
    select * replace (run_at at time zone 'UTC' as run_at) from forecasts
    where run_at = timestamptz '2025-10-02 06:00:00+00' and model_name = 'naive_repeat_last'
)
select * from logged
union all
select city_id, timestamp '2025-10-02 06:00:00', model, 12, last_date + 7, prediction_weeks::double[], null, null, null
from ({NAIVE_FORECAST}) anti join logged using (city_id)
"""

LATEST_FORECASTS = f"""
with newest as (select * from forecasts qualify run_at = max(run_at) over (partition by city_id, model_name))
select city_id, model_name, step, run_at at time zone 'UTC' as run_at, start_date + 7 * (step - 1) as date,
       {finite_or_null("yhat[step]")} as yhat, {finite_or_null("lower[step]")} as lower, {finite_or_null("upper[step]")} as upper
from (select *, generate_subscripts(yhat, 1)::int as step from newest)
"""

APPEND_FORECAST = f"""
with newest as (
    select * from forecasts
    qualify row_number() over (partition by city_id order by run_at desc, horizon desc, model_name) = 1
), steps as (select city_id, yhat, generate_subscripts(yhat, 1)::int as step from newest)
select city_id, date, coalesce(cases, 0)::double as cases, {finite_or_null("temp")} as temp, false as predicted
from weekly_cases left join weather_weekly using (city_id, date)
union all
select city_id, last_date + 7 * step, {finite_or_null("yhat[step]")}, null, true
from steps join ({NAIVE_FORECAST}) using (city_id) where step <= 12
"""

NAMED_WEEKLY_CASES = """
select name as city, strftime(date, '%Y-%m-%d') as date, cases, coalesce(total_cases, cases) as total_cases
from weekly_cases join cities on city_id = id
"""

NAMED_WEEKLY_WEATHER = f"""
select name as city, strftime(date, '%Y-%m-%d') as date,
       {finite_or_null("temp")} as temp, {finite_or_null("prec")} as prec, {finite_or_null("umid")} as umid
from weather_weekly join cities on city_id = id
"""

FIRST_STORED_ROWS = """
select row_number() over (order by city_id, date)::int as position, * from weekly_cases order by position limit 20
"""

COUNT_BY_PLACE = " union all ".join(
    f"select '{name}' as table_name, city_id, count(*) as row_count from {name} group by rollup (city_id)"
    for name in ("weekly_cases", "weather_weekly", "raw_cases")
)

SUMMARIZE_EXTRACT = """
select *, dengue + zika + chik as grand_total from (
    select count(*) as row_count, count(distinct city_id) as place_count, min(date) as first_date,
           max(date) as last_date,
           coalesce(sum(dengue), 0)::bigint as dengue, coalesce(sum(zika), 0)::bigint as zika,
           coalesce(sum(chik), 0)::bigint as chik
    from raw_cases
)
"""
