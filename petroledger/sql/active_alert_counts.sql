-- Unacknowledged alerts per severity.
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
), alerts as (
  select * from (
    select station_id, product_id, date,
      case when closing < 0 then 'Error' when cap > 0 and closing * 10 < cap then 'Crítico'
           when cap > 0 and closing * 100 < cap * 15 then 'Advertencia' when cap > 0 and closing * 5 <= cap then 'Información' end as severity,
      case when closing < 0 then 'Alerta urgente' when cap > 0 and closing * 10 < cap then 'Email + SMS'
           when cap > 0 and closing * 100 < cap * 15 then 'Email' when cap > 0 and closing * 5 <= cap then 'Log sistema' end as action,
      cast(case when closing < 0 then 0 when cap > 0 and closing * 10 < cap then 4
           when cap > 0 and closing * 100 < cap * 15 then 24 when cap > 0 and closing * 5 <= cap then 48 end as integer) as response_hours
    from ledger) where severity is not null
)
select severity, count(*) as alerts, count(distinct station_id) as stations
from alerts a where not exists (
  select 1 from alert_acks k where k.station_id = a.station_id and k.product_id = a.product_id and k.alert_date = a.date)
group by all
