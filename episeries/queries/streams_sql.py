"""DuckDB reference SQL for the final output of the streaming queries."""

from episeries.queries.loads_sql import ARCHIVE_WEEKS
from episeries.queries.responses_sql import PARSED_POLLS
from episeries.queries.serving_sql import CHANGE_PCT, LATEST_COUNTS, RANKED_WEEKS, TREND
from episeries.queries.sql_terms import count, day, week_start, zero_padded, slug
from episeries.queries.weekly_sql import NOTIFIED_CASES

STREAM_OBSERVATIONS = (
    f"select * exclude (well_formed) from ({PARSED_POLLS}) where columns(*) is not null"
)

STREAM_DAILY_OBSERVATIONS = f"""
with moments as (select * from ({STREAM_OBSERVATIONS}) qualify poll_id = max(poll_id) over (partition by city, date))
select id as city_id, date::date as date, avg(temp) as tmed, sum(rain_1h) as prcp, avg(humidity) as umid,
       count(*) as observations
from moments join cities on city = slug group by all
"""

STREAM_WEEKLY_REFRESH = f"""
with days as (
    select {slug("municipality")} as place, {day("date")} as day,
           last({count("total_cases")} order by row_id) as counted
    from case_reports group by all
)
select place, {week_start("day")} as date, sum(counted)::bigint as cases, sum(counted)::bigint as total_cases,
       count(*) as days
from days where place is not null and day is not null group by all
"""

STREAM_CODED_CASES = f"""
with sums as (
    select id as city_id, {week_start("day")} as date, sum(cases)::bigint as cases, sum(cases)::bigint as total_cases
    from ({NOTIFIED_CASES}) join cities on code = {zero_padded("ibge_code")} group by all
)
select * from sums union all select * from weekly_cases anti join sums using (city_id, date)
"""

STREAM_WEATHER_REFRESH = ARCHIVE_WEEKS

STREAM_LATEST_KPIS = f"""
select city_id, points, last_date, last_cases, previous_cases, {CHANGE_PCT} as change_pct, {TREND} as trend, ma4
from (select city_id, {LATEST_COUNTS} from ({RANKED_WEEKS}) group by all)
"""
