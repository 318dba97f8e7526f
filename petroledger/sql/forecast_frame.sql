-- Observed days of each forecastable series (active, at least 60 days) plus the 30 days after its last day.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), daily as (
  select distinct station_id, product_id, cast(issued_at as date) as date from s
), ok as (
  select d.station_id, d.product_id, max(d.date) as last_date
  from daily d join fuel_stations st using (station_id) join fuel_products pr using (product_id)
  where st.active and pr.active
  group by all having count(*) >= 60
)
select d.station_id, d.product_id, d.date, 'historico' as kind
from daily d join ok using (station_id, product_id)
union all
select station_id, product_id, cast(unnest(generate_series(last_date + 1, last_date + 30, interval 1 day)) as date), 'prediccion'
from ok
