-- One row of headline figures: sales, litres, gross margin, anomalies, invoices, ledger rows.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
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
), daily as (
  select station_id, product_id, cast(issued_at as date) as date,
    cast(sum(litres) as decimal(28,4)) as litres,
    cast(sum(total) as decimal(28,4)) as amount,
    cast(sign(sum(unit_price)) * ((2 * cast(abs(sum(unit_price)) * 10000 as hugeint) + count(*)) // (2 * count(*))) / 10000.0 as decimal(18,4)) as avg_price,
    count(*) as line_count
  from s group by all
), act as (
  select d.*, coalesce(st.active and pr.active, false) as active
  from daily d left join fuel_stations st using (station_id) left join fuel_products pr using (product_id)
), sc as (
  select station_id, product_id, date, cast(litres as double) as y,
    count(*) over w as n, avg(cast(litres as double)) over w as mean, stddev_samp(cast(litres as double)) over w as sd,
    quantile_cont(cast(litres as double), 0.25) over w as q1, quantile_cont(cast(litres as double), 0.75) over w as q3
  from act where active
  window w as (partition by station_id, product_id)
), va as (
  select station_id, product_id, date from sc
  where n >= 30 and sd > 0 and abs((y - mean) / sd) >= 2 and (y < q1 - 1.5 * (q3 - q1) or y > q3 + 1.5 * (q3 - q1))
), bp as (
  select product_id, sum(litres) as ls, sum(total) as rev from s group by all
), cp as (
  select product_id, sum(total) as bt, sum(litres) as bl from p group by all
), k as (
  select sum(rev) as sa, sum(ls) as ls,
    sum(case when bl > 0 then cast(ls as double) * cast(bt as double) / cast(bl as double) else 0 end) as cos
  from bp left join cp using (product_id)
)
select cast(coalesce(sa, 0) as decimal(28,4)) as sales_amount, cast(coalesce(ls, 0) as decimal(28,4)) as litres_sold,
  case when sa <> 0 then round((cast(sa as double) - cos) * 100 / cast(sa as double), 2) end as gross_margin_pct,
  (select count(*) from va) as anomalies,
  (select count(distinct uuid) from xml_control) as invoices,
  (select count(*) from ledger) as snapshots
from k
