-- Volume anomalies per series and severity, with product and overall totals.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), daily as (
  select station_id, product_id, cast(issued_at as date) as date,
    cast(sum(litres) as decimal(28,4)) as litres,
    cast(sign(sum(unit_price)) * ((2 * cast(abs(sum(unit_price)) * 10000 as hugeint) + count(*)) // (2 * count(*))) / 10000.0 as decimal(18,4)) as avg_price,
    count(*) as line_count
  from s group by all
), act as (
  select d.*, coalesce(st.active and pr.active, false) as active
  from daily d left join fuel_stations st using (station_id) left join fuel_products pr using (product_id)
), sc as (
  select station_id, product_id, date, cast(litres as double) as y,
    count(*) over w as n, avg(cast(litres as double)) over w as mean, stddev_samp(cast(litres as double)) over w as sd,
    quantile_cont(cast(litres as double), 0.25) over w as q1, quantile_cont(cast(litres as double), 0.75) over w as q3
  from act where active
  window w as (partition by station_id, product_id)
), va as (
  select station_id, product_id, date, round(y, 2) as litres, round(mean, 2) as mean, round(sd, 2) as stddev,
    round((y - mean) / sd, 4) as z_score,
    case when (y - mean) / sd > 0 then 'alta' else 'baja' end as direction,
    case when abs((y - mean) / sd) > 4 then 'extrema' when abs((y - mean) / sd) > 3 then 'alta' else 'moderada' end as severity
  from sc
  where n >= 30 and sd > 0 and abs((y - mean) / sd) >= 2 and (y < q1 - 1.5 * (q3 - q1) or y > q3 + 1.5 * (q3 - q1))
)
select station_id, product_id,
  count(*) filter (where severity = 'moderada') as moderate,
  count(*) filter (where severity = 'alta') as high,
  count(*) filter (where severity = 'extrema') as extreme,
  count(*) as total
from va group by rollup (product_id, station_id)
