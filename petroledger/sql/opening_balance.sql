-- Stored closing in force just before 2023-01-01 for each active series.
with ser as (
  select st.station_id, pr.product_id from fuel_stations st join fuel_products pr on st.active and pr.active
), k as (
  select station_id, product_id, max(snapshot_date) as snapshot_date, arg_max(closing, snapshot_date) as c
  from stock_snapshots where snapshot_date < date '2023-01-01' group by all
)
select ser.station_id, ser.product_id, k.snapshot_date, cast(coalesce(k.c, 0) as decimal(18,4)) as opening
from ser left join k using (station_id, product_id)
