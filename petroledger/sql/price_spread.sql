-- Weekly mean purchase cost beside weekly mean sale price per series.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), weekly as (
  select station_id, product_id, cast(date_trunc('week', cast(received_at as date)) as date) as week_start,
    cast(sum(litres) as decimal(28,4)) as litres, cast(sum(total) as decimal(28,4)) as cost,
    cast(sign(sum(unit_cost)) * ((2 * cast(abs(sum(unit_cost)) * 10000 as hugeint) + count(*)) // (2 * count(*))) / 10000.0 as decimal(18,4)) as avg_cost
  from p group by all
), ws as (
  select station_id, product_id, cast(date_trunc('week', cast(issued_at as date)) as date) as week_start,
    cast((sign(sum(unit_price)) * ((2 * cast(abs(sum(unit_price)) * 10000 as hugeint) + count(*)) // (2 * (count(*)))) / 10000.0) as decimal(18,4)) as avg_price
  from s group by all
)
select station_id, product_id, week_start, avg_cost, avg_price, cast(avg_price - avg_cost as decimal(19,4)) as spread
from weekly join ws using (station_id, product_id, week_start)
