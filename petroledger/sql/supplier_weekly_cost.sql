-- Weekly litres, cost, volume-weighted unit cost and deliveries per supplier and product.
with p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), g as (
  select upper(regexp_replace(supplier_tax_id, '^\s+|\s+$', '', 'g')) as supplier_tax_id, product_id,
    cast(date_trunc('week', cast(received_at as date)) as date) as week_start,
    cast(sum(litres) as decimal(28,4)) as litres, cast(sum(total) as decimal(28,4)) as cost, count(distinct uuid) as deliveries
  from p where supplier_tax_id is not null group by all
)
select supplier_tax_id, product_id, week_start, litres, cost,
  case when litres > 0 then cast(sign(cost) * ((2 * cast(abs(cost) * 10000 as hugeint) * 10000 + cast(litres * 10000 as hugeint))
        // (2 * cast(litres * 10000 as hugeint))) / 10000.0 as decimal(18,4)) end as unit_cost,
  deliveries
from g
