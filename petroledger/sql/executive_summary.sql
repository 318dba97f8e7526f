-- Per active series: 30-day totals, current stock and status, 7-day price.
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
), mv as (
  select station_id, product_id, d as date, sum(li) as li, sum(lo) as lo
  from (
    select station_id, product_id, cast(received_at as date) as d, litres as li, 0 as lo from p
    union all
    select station_id, product_id, cast(issued_at as date) as d, 0 as li, litres as lo from s
  ) group by all
), b as (
  select min(d) as first_date, max(d) as last_date from (
    select cast(issued_at as date) as d from fuel_sales
    union all select cast(received_at as date) from fuel_purchases)
), r as (
  select b.first_date as lo_d, b.last_date as hi_d from b
), ser as (
  select st.station_id, pr.product_id, coalesce(st.capacity_litres, 0) as cap
  from fuel_stations st join fuel_products pr on st.active and pr.active
), grid as (
  select ser.*, cast(unnest(generate_series(r.lo_d, r.hi_d, interval 1 day)) as date) as date
  from ser join r on r.lo_d <= r.hi_d
), seed as (
  select station_id, product_id, arg_max(closing, snapshot_date) as c
  from stock_snapshots join r on snapshot_date < r.lo_d  group by all
), dense as (
  select g.*, coalesce(m.li, 0) as li, coalesce(m.lo, 0) as lo, coalesce(seed.c, 0) as sd
  from grid g
  left join mv m using (station_id, product_id, date)
  left join seed using (station_id, product_id)
), led as (
  select *, sd + sum(li - lo) over (partition by station_id, product_id order by date
                                    rows between unbounded preceding and current row) as closing
  from dense
), ledger as (
  select station_id, product_id, date, cap,
    cast(closing - li + lo as decimal(28,4)) as opening,
    cast(li as decimal(28,4)) as litres_in,
    cast(lo as decimal(28,4)) as litres_out,
    cast(closing as decimal(28,4)) as closing,
    case when cap > 0 then cast(sign(closing) * ((2 * cast(abs(closing) * 10000 as hugeint) * 10000 + cast(cap * 10000 as hugeint))
          // (2 * cast(cap * 10000 as hugeint))) / 100.0 as decimal(18,2)) end as fill_pct,
    case when closing < 0 then 'Critico' when cap > 0 and closing * 10 < cap then 'Alerta' else 'Normal' end as status
  from led
)
select ser.station_id, ser.product_id, st.station_name, pr.product_name,
  coalesce(tt.litres_30d, 0) as litres_sold_30d, coalesce(tt.amount_30d, 0) as amount_30d,
  coalesce(tt.lines_30d, 0) as transactions_30d, coalesce(tt.bought_30d, 0) as litres_bought_30d,
  coalesce(tt.cost_30d, 0) as cost_30d, cast(coalesce(cur.closing, 0) as decimal(28,4)) as current_stock,
  cur.status as stock_status, cast(coalesce(tt.price_7d, 0) as decimal(18,4)) as avg_price_7d
from ser left join tt using (station_id, product_id)
left join (select * from ledger qualify row_number() over (partition by station_id, product_id order by date desc) = 1) cur
  using (station_id, product_id)
left join fuel_stations st using (station_id) left join fuel_products pr using (product_id)
