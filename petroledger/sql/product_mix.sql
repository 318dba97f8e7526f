-- Litre share and volume-weighted price per product, per station and chain-wide.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
, ps as (select station_id, product_id, sum(litres) as litres, sum(total) as amount from s group by all)
, both_ as (
  select * from ps
  union all select null, product_id, sum(litres), sum(amount) from ps group by product_id
)
select station_id, product_id, cast(litres as decimal(28,4)) as litres,
  cast(litres as double) / cast(sum(litres) over (partition by station_id) as double) * 100 as share,
  case when litres > 0 then cast((sign(amount) * ((2 * cast(abs(amount) * 10000 * 10000 as hugeint) + cast(litres * 10000 as hugeint)) // (2 * (cast(litres * 10000 as hugeint)))) / 10000.0) as decimal(18,4)) end as avg_price
from both_
