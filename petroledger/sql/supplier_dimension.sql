-- One row per supplier tax id.
with d as (
with r as (
  select *, row_number() over (partition by uuid, line_no order by loaded_at desc) = 1 as latest,
    upper(regexp_replace(supplier_tax_id, '^\s+|\s+$', '', 'g')) as k
  from fuel_purchases where supplier_tax_id is not null
)
select k, arg_max(supplier_name, (received_at, uuid, line_no)) filter (where supplier_name is not null) as name,
  count(distinct uuid) as invoices,
  cast(sum(litres) filter (where latest) as decimal(28,4)) as litres,
  cast(sum(total) filter (where latest) as decimal(28,4)) as amount,
  cast(min(received_at) as date) as first_date, cast(max(received_at) as date) as last_date
from r group by k
)
select k as supplier_tax_id, name, first_date as first_received, last_date as last_received, invoices, litres from d
