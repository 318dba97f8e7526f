-- Stored, kept and dropped fact lines per month when every line is kept once.
with facts as (
    select 'venta' as fact, uuid, line_no, cast(date_trunc('month', issued_at) as date) as month, litres, total, loaded_at from fuel_sales
    union all
    select 'compra', uuid, line_no, cast(date_trunc('month', received_at) as date), litres, total, loaded_at from fuel_purchases
),
ranked as (
    select *, row_number() over (partition by fact, uuid, line_no order by loaded_at desc) = 1 as kept from facts
)
select fact, month, count(*) as rows_read, count(*) filter (where kept) as rows_kept, count(*) filter (where not kept) as rows_dropped,
       count(distinct uuid) filter (where kept) as invoices,
       cast(coalesce(sum(litres) filter (where kept), 0) as decimal(28,4)) as litres,
       cast(coalesce(sum(total) filter (where kept), 0) as decimal(28,4)) as amount
from ranked group by all
