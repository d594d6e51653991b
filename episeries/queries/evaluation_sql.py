"""DuckDB reference SQL for the forecast evaluation queries."""

_MAE = "avg(abs(predicted - actual))"
_MSE = "avg((predicted - actual) ^ 2)"
_SMAPE = "100 * avg(if(predicted = actual, 0, abs(predicted - actual) / ((abs(actual) + abs(predicted)) / 2)))"

SCORED_VALUES = """
select logged.city_id, model_name, step, predicted, cases as actual
from (select *, unnest(yhat) as predicted, generate_subscripts(yhat, 1)::int as step from forecasts) logged
join weekly_cases on logged.city_id = weekly_cases.city_id and date = start_date + 7 * (step - 1)
where isfinite(predicted) and cases is not null
"""

FORECAST_ERRORS = f"""
select city_id, model_name, count(*) as n, {_MAE} as mae, {_MSE} as mse, sqrt({_MSE}) as rmse, {_SMAPE} as smape
from ({SCORED_VALUES}) group by all
"""

BEST_MODEL_BY_PLACE = f"""
select *, count(*) over (partition by city_id) as candidates
from (select city_id, model_name, count(*) as n, {_MAE} as mae from ({SCORED_VALUES}) where step = 1 group by all)
qualify row_number() over (partition by city_id order by round(mae, 6), model_name) = 1
"""

BACKTEST_NAIVE = f"""
with served as (
    select city_id, cutoff, date as origin_date, coalesce(cases, 0) as predicted
    from weekly_cases, (select unnest([date '2021-12-31', date '2022-12-31', date '2023-12-31']) as cutoff)
    where date <= cutoff qualify date = max(date) over (partition by city_id, cutoff)
), scored as (
    select served.*, cases as actual from served join weekly_cases using (city_id)
    where date - origin_date between 7 and 84 and (date - origin_date) % 7 = 0 and cases is not null
)
select city_id, cutoff, origin_date, predicted, count(*) as n, {_MAE} as mae, sqrt({_MSE}) as rmse, {_SMAPE} as smape
from scored group by all
"""
