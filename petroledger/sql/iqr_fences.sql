-- Exact quartiles of daily litres and 1.5 x IQR fences per series.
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
select station_id, product_id, q1, q3, q1 - 1.5 * (q3 - q1) as lower_fence, q3 + 1.5 * (q3 - q1) as upper_fence
from (select station_id, product_id, quantile_cont(cast(litres as double), 0.25) as q1,
        quantile_cont(cast(litres as double), 0.75) as q3 from daily group by all)
