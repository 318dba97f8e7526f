-- Per series and business day: litres, amount, mean unit price, line count, litres per shift.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
select station_id, product_id, cast(issued_at as date) as date,
  cast(sum(litres) as decimal(28,4)) as litres,
  cast(sum(total) as decimal(28,4)) as amount,
  cast((sign(sum(unit_price)) * ((2 * cast(abs(sum(unit_price)) * 10000 as hugeint) + count(*)) // (2 * (count(*)))) / 10000.0) as decimal(18,4)) as avg_price,
  count(*) as line_count,
  cast(coalesce(sum(litres) filter (where hour(issued_at) >= 6 and hour(issued_at) < 14), 0) as decimal(28,4)) as litres_morning,
  cast(coalesce(sum(litres) filter (where hour(issued_at) >= 14 and hour(issued_at) < 22), 0) as decimal(28,4)) as litres_evening,
  cast(coalesce(sum(litres) filter (where hour(issued_at) < 6 or hour(issued_at) >= 22), 0) as decimal(28,4)) as litres_night
from s group by all
