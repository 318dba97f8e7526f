-- Litres sold by ISO weekday and shift, all seven weekdays.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
select w.weekday,
  cast(coalesce(sum(litres) filter (where hour(issued_at) >= 6 and hour(issued_at) < 14), 0) as decimal(28,4)) as litres_morning,
  cast(coalesce(sum(litres) filter (where hour(issued_at) >= 14 and hour(issued_at) < 22), 0) as decimal(28,4)) as litres_evening,
  cast(coalesce(sum(litres) filter (where hour(issued_at) < 6 or hour(issued_at) >= 22), 0) as decimal(28,4)) as litres_night
from (select cast(range as integer) as weekday from range(1, 8)) w
left join s on isodow(cast(s.issued_at as date)) = w.weekday
group by all
