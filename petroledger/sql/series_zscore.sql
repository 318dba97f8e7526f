-- Daily litres and mean price standardised against the whole series.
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
select station_id, product_id, date,
  case when ls is not null and ls <> 0 then (cast(litres as double) - lm) / ls end as litres_z,
  case when ps is not null and ps <> 0 then (cast(avg_price as double) - pm) / ps end as price_z
from (select *, avg(cast(litres as double)) over w as lm, stddev_samp(cast(litres as double)) over w as ls,
        avg(cast(avg_price as double)) over w as pm, stddev_samp(cast(avg_price as double)) over w as ps
      from daily window w as (partition by station_id, product_id))
