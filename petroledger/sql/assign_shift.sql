-- Business date and shift of each stored sale line.
with s as (
  select * from fuel_sales
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
), p as (
  select * from fuel_purchases
  qualify row_number() over (partition by uuid, line_no order by loaded_at desc) = 1
)
select uuid, line_no, cast(issued_at as date) as date,
  case when hour(issued_at) >= 6 and hour(issued_at) < 14 then 'Matutino'
       when hour(issued_at) >= 14 and hour(issued_at) < 22 then 'Vespertino' else 'Nocturno' end as shift
from s
