-- Monthly litres and money sold against bought per product.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
select product_id, month,
  cast(coalesce(sum(ls), 0) as decimal(28,4)) as litres_sold, cast(coalesce(sum(a), 0) as decimal(28,4)) as amount_sold,
  cast(coalesce(sum(lb), 0) as decimal(28,4)) as litres_bought, cast(coalesce(sum(cb), 0) as decimal(28,4)) as cost_bought
from (
  select product_id, cast(date_trunc('month', cast(issued_at as date)) as date) as month, litres as ls, total as a, null as lb, null as cb from s
  union all
  select product_id, cast(date_trunc('month', cast(received_at as date)) as date), null, null, litres, total from p
) group by all
