-- Per series and Monday-Sunday week: litres, cost, mean unit cost, line count.
with p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
select station_id, product_id, cast(date_trunc('week', cast(received_at as date)) as date) as week_start,
  cast(date_trunc('week', cast(received_at as date)) as date) + 6 as week_end,
  cast(sum(litres) as decimal(28,4)) as litres,
  cast(sum(total) as decimal(28,4)) as cost,
  cast((sign(sum(unit_cost)) * ((2 * cast(abs(sum(unit_cost)) * 10000 as hugeint) + count(*)) // (2 * (count(*)))) / 10000.0) as decimal(18,4)) as avg_cost,
  count(*) as line_count
from p group by all
