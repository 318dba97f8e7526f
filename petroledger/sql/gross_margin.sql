-- Gross margin per product at the volume-weighted purchase cost.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
, sold as (select product_id, cast(sum(total) as decimal(28,4)) as revenue, cast(sum(litres) as decimal(28,4)) as litres_sold from s group by all)
, cost as (select product_id, sum(total) as bt, sum(litres) as bl from p group by all)
, j as (
  select sold.*, case when bl > 0 then cast(((2 * cast(bt * 10000 as hugeint) * 10000 + cast(bl * 10000 as hugeint)) // (2 * cast(bl * 10000 as hugeint))) / 10000.0 as decimal(18,4)) end as unit_cost
  from sold left join cost using (product_id)
)
select product_id, revenue, litres_sold, unit_cost, cast(litres_sold * unit_cost as decimal(38,4)) as cost_of_sold,
  case when revenue <> 0 and unit_cost is not null then
    cast(sign(revenue - cast(litres_sold * unit_cost as decimal(38,4))) * ((2 * cast(abs(revenue - cast(litres_sold * unit_cost as decimal(38,4))) * 10000 as hugeint) * 100 * 100 + cast(revenue * 10000 as hugeint)) // (2 * cast(revenue * 10000 as hugeint))) / 100.0 as double) end as margin_pct
from j
