-- Per series, earliest business date touched by lines loaded since 2025-10-01 00:00 UTC.
with s as (
  select station_id, product_id, cast(issued_at as date) as d from fuel_sales
  where loaded_at >= timestamptz '2025-10-01 00:00:00+00'
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select station_id, product_id, cast(received_at as date) as d from fuel_purchases
  where loaded_at >= timestamptz '2025-10-01 00:00:00+00'
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
select station_id, product_id, min(d) as recompute_from, count(*) as lines,
  count(*) filter (where d < date '2025-10-01') as late_lines
from (select * from s union all select * from p) group by all
