-- 30-day sales and purchases and 7-day mean price per series as of 2025-11-15.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), daily as (
  select station_id, product_id, cast(issued_at as date) as date,
    cast(sum(litres) as decimal(28,4)) as litres,
    cast(sum(total) as decimal(28,4)) as amount,
    cast(sign(sum(unit_price)) * ((2 * cast(abs(sum(unit_price)) * 10000 as hugeint) + count(*)) // (2 * count(*))) / 10000.0 as decimal(18,4)) as avg_price,
    count(*) as line_count
  from s group by all
), weekly as (
  select station_id, product_id, cast(date_trunc('week', cast(received_at as date)) as date) as week_start,
    cast(sum(litres) as decimal(28,4)) as litres, cast(sum(total) as decimal(28,4)) as cost,
    cast(sign(sum(unit_cost)) * ((2 * cast(abs(sum(unit_cost)) * 10000 as hugeint) + count(*)) // (2 * count(*))) / 10000.0 as decimal(18,4)) as avg_cost
  from p group by all
), u as (
  select station_id, product_id, litres as l30, amount as a30, line_count as n30,
    case when date >= date '2025-11-15' - 7 then avg_price end as p7,
    case when date >= date '2025-11-15' - 7 then 1 end as c7, null as b30, null as k30
  from daily where date >= date '2025-11-15' - 30
  union all
  select station_id, product_id, null, null, null, null, null, litres, cost
  from weekly where week_start >= date '2025-11-15' - 30
), tt as (
  select station_id, product_id,
    cast(coalesce(sum(l30), 0) as decimal(28,4)) as litres_30d,
    cast(coalesce(sum(a30), 0) as decimal(28,4)) as amount_30d,
    cast(coalesce(sum(n30), 0) as bigint) as lines_30d,
    cast(coalesce(sum(b30), 0) as decimal(28,4)) as bought_30d,
    cast(coalesce(sum(k30), 0) as decimal(28,4)) as cost_30d,
    case when sum(c7) > 0 then cast((sign(sum(p7)) * ((2 * cast(abs(sum(p7)) * 10000 as hugeint) + sum(c7)) // (2 * (sum(c7)))) / 10000.0) as decimal(18,4)) end as price_7d
  from u group by all
)
select * from tt
