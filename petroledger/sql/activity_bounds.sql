-- First and last business date over both fact tables.
select min(d) as first_date, max(d) as last_date from (
  select cast(issued_at as date) as d from fuel_sales
  union all select cast(received_at as date) from fuel_purchases)
