-- Calendar from the first fact date through 30 days after the last.
with b as (
  select min(d) as lo, max(d) as hi from (
    select cast(issued_at as date) as d from fuel_sales union all select cast(received_at as date) from fuel_purchases)
), days as (select cast(unnest(generate_series(lo, hi + 30, interval 1 day)) as date) as date from b)
select date, cast(year(date) as integer) as year, cast(month(date) as integer) as month, cast(day(date) as integer) as day,
  cast(isodow(date) as integer) as weekday, cast(weekofyear(date) as integer) as iso_week,
  cast(date_trunc('week', date) as date) as week_start, cast(date_trunc('month', date) as date) as month_start,
  cast(quarter(date) as integer) as quarter, isodow(date) >= 6 as is_weekend
from days
