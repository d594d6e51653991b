"""DuckDB reference SQL for the model input queries: features, scaling, windows and splits."""

from collections.abc import Iterable

from episeries.operators.features import STATION_FEATURES as _STATION_NAMES
from episeries.queries.sql_terms import finite_or_null
from episeries.queries.weekly_sql import CASES_WITH_WEATHER, WEATHER_WITH_CASES

_MEASURES = ("temp", "prec", "umid")
_IMPUTED_COLUMNS = ("cases", *_MEASURES)
_CITY_WINDOW = "partition by city_id order by date"
_PLACE_WINDOW = "partition by place order by date"
_SEASONAL_ANGLE = "2 * pi() * ((date - (select min(date) from weekly_cases)) / 7) / 52"


def _lags(column: str, offsets: Iterable[int]) -> dict[str, str]:
    return {
        f"{column}_lag{n}": f"lag({column}, {n}) over ({_CITY_WINDOW})" for n in offsets
    }


def _moving_means(column: str) -> dict[str, str]:
    return {
        f"{column}_mm{n}": f"avg({column}) over ({_CITY_WINDOW} rows {n - 1} preceding)"
        for n in (2, 4, 8)
    }


def _z_score(column: str, window_spec: str) -> str:
    stddev = f"stddev_pop({column}) over ({window_spec})"
    return f"if({stddev} < 1e-11, 0, ({column} - avg({column}) over ({window_spec})) / {stddev})"


def _tail_split(samples_sql: str) -> str:
    is_validation = f"row_number() over ({_CITY_WINDOW} desc) <= ceil(count(*) over (partition by city_id) / 5)"
    return f"select *, if({is_validation}, 'validation', 'train') as split from ({samples_sql})"


_FEATURES = {
    **{name: name for name in _MEASURES},
    **_lags("cases", range(1, 13)),
    **{
        column: sql
        for name in _MEASURES
        for column, sql in (_lags(name, (1, 2, 4, 8)) | _moving_means(name)).items()
    },
    **_moving_means("cases"),
    "s_sin": f"sin({_SEASONAL_ANGLE})",
    "s_cos": f"cos({_SEASONAL_ANGLE})",
    "month": "month(date)::int",
}

BUILD_FEATURE_TABLE = f"""
select city_id, date, cases, {", ".join(f"{sql} as {name}" for name, sql in _FEATURES.items())}
from ({CASES_WITH_WEATHER})
"""

COMPLETE_FEATURES = (
    f"select * from ({BUILD_FEATURE_TABLE}) where columns(*) is not null"
)

COMPACT_FEATURES = f"""
select city_id, date, cases, avg(cases) over ({_CITY_WINDOW} rows 3 preceding) as mm4, temp, prec, umid,
       lag(cases::double, 1) over ({_CITY_WINDOW}) as lag1, lag(cases::double, 2) over ({_CITY_WINDOW}) as lag2,
       weekofyear(date)::int as weekofyear
from ({CASES_WITH_WEATHER})
"""

TRAINING_READINESS = f"""
select *, greatest(complete_weeks - 35, 0) as samples, complete_weeks > 35 as ready from (
    select city_id, count(*) as case_weeks, count(every.temp + every.prec + every.umid) as weather_weeks,
           count(complete.date) as complete_weeks, min(complete.date) as first_complete,
           max(complete.date) as last_complete
    from ({CASES_WITH_WEATHER}) every left join ({COMPLETE_FEATURES}) complete using (city_id, date) group by city_id
)
"""

_NAN_TO_NULL = "if(isnan({0}), null, {0})"
_IMPUTED_VALUE = (
    f"coalesce(last_value({_NAN_TO_NULL} ignore nulls) over ({_CITY_WINDOW}), "
    f"last_value({_NAN_TO_NULL} ignore nulls) over ({_CITY_WINDOW} desc)) as {{0}}"
)

FILL_GAPS = f"""
select city_id, date, cases, {", ".join(f"coalesce({finite_or_null(name)}, 0) as {name}" for name in _MEASURES)} from (
    select city_id, date, coalesce(cases, total_cases) as cases, {", ".join(map(_IMPUTED_VALUE.format, _MEASURES))}
    from weekly_cases left join weather_weekly using (city_id, date) where coalesce(cases, total_cases) is not null
)
"""

STATION_FEATURES = f"""
select * from (
    select place, date, total_cases, {", ".join(_STATION_NAMES[:10])},
           lag(total_cases, 1) over ({_PLACE_WINDOW}) as total_cases_lag1,
           lag(total_cases, 2) over ({_PLACE_WINDOW}) as total_cases_lag2
    from ({WEATHER_WITH_CASES})
) where columns(*) is not null
"""

MINMAX_SCALE = """
select city_id, date, cases, min(cases) over () as data_min, max(cases) over () as data_max,
       if(data_min = data_max, 0, (cases - data_min) / (data_max - data_min)) as scaled, cases::double as restored
from weekly_cases where cases is not null
"""

STANDARD_SCALE = f"""
select city_id, date, [{", ".join(_z_score(name, "") for name in _FEATURES)}] as features,
       {_z_score("cases", "")} as target
from ({COMPLETE_FEATURES})
"""

SCALE_BY_PLACE = f"""
select place, date, [{", ".join(_z_score(name, "partition by place") for name in _STATION_NAMES)}] as features,
       total_cases
from (select * from ({STATION_FEATURES}) qualify count(*) over (partition by place) >= 9)
"""

SEQUENCE_WINDOWS = f"""
select place, date, lag(date, 8) over ({_PLACE_WINDOW}) as first_date,
       list(features) over ({_PLACE_WINDOW} rows between 8 preceding and 1 preceding) as x, total_cases as y
from ({SCALE_BY_PLACE}) qualify row_number() over ({_PLACE_WINDOW}) > 8
"""

HORIZON_WINDOWS = f"""
select * from (
    select city_id, date as origin_date, lead(date, 12) over ({_CITY_WINDOW}) as end_date,
           list([{", ".join(_FEATURES)}]::double[]) over ({_CITY_WINDOW} rows 23 preceding) as x,
           list(cases) over ({_CITY_WINDOW} rows between 1 following and 12 following) as y
    from ({COMPLETE_FEATURES})
) where len(x) = 24 and len(y) = 12
"""

_IMPUTED_WINDOWS = f"""
select city_id, date, cases as y,
       list([{", ".join(_IMPUTED_COLUMNS)}]::double[]) over ({_CITY_WINDOW} rows between 14 preceding and 1 preceding) as x
from ({FILL_GAPS}) qualify row_number() over ({_CITY_WINDOW}) > 14
"""
_TRAIN_Z_SCORE = (
    "(step[{0}] - avg(step[{0}]) filter (split = 'train') over ())"
    " / coalesce(nullif(stddev_pop(step[{0}]) filter (split = 'train') over (), 0), 1)"
)

SCALE_WINDOWS = f"""
with steps as (
    select city_id, date, split, y, unnest(x) as step, generate_subscripts(x, 1) as n
    from ({_tail_split(_IMPUTED_WINDOWS)})
), scaled as (select *, [{", ".join(map(_TRAIN_Z_SCORE.format, range(1, 5)))}] as z from steps)
select city_id, date, split, list(z order by n) as x, y from scaled where z[1] is not null group by all
"""

SPLIT_HOLDOUT = f"""
with targets as (
    select city_id, date, cases as y from weekly_cases where cases is not null
    qualify row_number() over ({_CITY_WINDOW}) > 12
)
select *, case when row_number() over ({_CITY_WINDOW} desc) <= 52 then 'test'
               when row_number() over ({_CITY_WINDOW}) <= floor(0.8 * (count(*) over (partition by city_id) - 52))
               then 'train'
               else 'validation' end as split
from targets
"""

SPLIT_TAIL = _tail_split(f"""
select city_id, date, coalesce(cases, total_cases) as y from weekly_cases
where coalesce(cases, total_cases) is not null qualify row_number() over ({_CITY_WINDOW}) > 14
""")
