-- Monthly margin with each sale line matched to the purchase lines that its litres came from.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), sold as (
  select *, sum(litres) over (partition by station_id, product_id order by issued_at, uuid, line_no rows unbounded preceding) as hi
  from s where litres > 0
), bought as (
  select *, sum(litres) over (partition by station_id, product_id order by received_at, uuid, line_no rows unbounded preceding) as hi
  from p where litres > 0
), matched as (
  select sold.uuid, sold.line_no,
    sum(least(sold.hi, bought.hi) - greatest(sold.hi - sold.litres, bought.hi - bought.litres)) as litres_costed,
    sum(cast(least(sold.hi, bought.hi) - greatest(sold.hi - sold.litres, bought.hi - bought.litres) as double)
      * cast(bought.total as double) / cast(bought.litres as double)) as cost
  from sold join bought on sold.station_id = bought.station_id and sold.product_id = bought.product_id
    and sold.hi - sold.litres < bought.hi and bought.hi - bought.litres < sold.hi
  group by all
), months as (
  select station_id, product_id, cast(date_trunc('month', issued_at) as date) as month,
    cast(sum(litres) as decimal(28,4)) as litres, cast(sum(total) as decimal(28,4)) as revenue,
    cast(coalesce(sum(litres_costed), 0) as decimal(28,4)) as litres_costed, coalesce(sum(cost), 0.0) as cost
  from sold left join matched using (uuid, line_no)
  group by all
)
select *, case when litres_costed = litres and revenue <> 0
  then (cast(revenue as double) - cost) / cast(revenue as double) * 100 end as margin_pct
from months
