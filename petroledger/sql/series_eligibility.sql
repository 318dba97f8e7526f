-- Days, spread, activity and eligibility for anomaly scoring and forecasting.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), daily as (
  select station_id, product_id, cast(issued_at as date) as date,
    cast(sum(litres) as decimal(28,4)) as litres,
    cast(sign(sum(unit_price)) * ((2 * cast(abs(sum(unit_price)) * 10000 as hugeint) + count(*)) // (2 * count(*))) / 10000.0 as decimal(18,4)) as avg_price,
    count(*) as line_count
  from s group by all
)
select g.station_id, g.product_id, g.days, g.sd as stddev,
  coalesce(st.active and pr.active, false) as active,
  coalesce(st.active and pr.active, false) and g.days >= 30 and coalesce(g.sd > 0, false) as anomaly_ok,
  coalesce(st.active and pr.active, false) and g.days >= 60 as forecast_ok
from (select station_id, product_id, count(*) as days, stddev_samp(cast(litres as double)) as sd from daily group by all) g
left join fuel_stations st using (station_id) left join fuel_products pr using (product_id)
