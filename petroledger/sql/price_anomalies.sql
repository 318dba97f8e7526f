-- Days whose mean price is strictly more than two deviations from the series mean.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), daily as (
  select station_id, product_id, cast(issued_at as date) as date,
    cast(sum(litres) as decimal(28,4)) as litres,
    cast(sign(sum(unit_price)) * ((2 * cast(abs(sum(unit_price)) * 10000 as hugeint) + count(*)) // (2 * count(*))) / 10000.0 as decimal(18,4)) as avg_price,
    count(*) as line_count
  from s group by all
)
, sc as (
  select *, avg(cast(avg_price as double)) over w as m, stddev_samp(cast(avg_price as double)) over w as sd
  from daily window w as (partition by station_id, product_id)
)
select sc.station_id, sc.product_id, st.station_name, pr.product_name, sc.date, sc.avg_price,
  round(m, 4) as expected_price, round(abs(cast(avg_price as double) - m) / sd, 2) as z_score
from sc join fuel_stations st using (station_id) join fuel_products pr using (product_id)
where sd > 0 and abs(cast(avg_price as double) - m) > 2 * sd
