-- Error of the forecast stored in the month before, per series and month.
with lines as (
    select *, row_number() over (partition by uuid, line_no order by loaded_at desc) as newest from fuel_sales
),
observed as (
    select station_id, product_id, cast(issued_at as date) as day, sum(litres) as litres from lines where newest = 1 group by all
),
chosen as (
    select *, row_number() over (partition by station_id, product_id, forecast_date order by computed_at desc) as newest
    from stored_forecasts
    where kind = 'prediccion'
      and date_trunc('month', made_on) = date_trunc('month', forecast_date) - interval 1 month
),
scored as (
    select o.*, f.litres_predicted as predicted, abs(f.litres_predicted - o.litres) as error,
           f.litres_low is not null and f.litres_high is not null as banded,
           o.litres between f.litres_low and f.litres_high as inside
    from chosen f join observed o on o.station_id = f.station_id and o.product_id = f.product_id and o.day = f.forecast_date
    where f.newest = 1
)
select station_id, product_id, cast(date_trunc('month', day) as date) as month, count(*) as days,
       cast(sum(litres) as decimal(28,4)) as litres, cast(sum(predicted) as decimal(28,4)) as predicted,
       cast(sum(error) as double) / count(*) as mean_abs_error,
       cast(sum(error) as double) / nullif(cast(sum(litres) as double), 0) * 100 as error_pct,
       cast(count(*) filter (where banded and inside) as double) / nullif(count(*) filter (where banded), 0) * 100 as inside_pct
from scored group by all
