-- Fact lines stored more than once; identical when all columns but loaded_at agree.
select 'venta' as fact, uuid, line_no, count(*) as copies,
  count(distinct (station_id, product_id, issued_at, litres, unit_price, subtotal, total, customer_tax_id, customer_name)) = 1 as identical,
  min(loaded_at) as first_loaded, max(loaded_at) as last_loaded
from fuel_sales group by uuid, line_no having count(*) > 1
union all
select 'compra', uuid, line_no, count(*),
  count(distinct (station_id, product_id, received_at, litres, unit_cost, subtotal, total, supplier_tax_id, supplier_name)) = 1,
  min(loaded_at), max(loaded_at)
from fuel_purchases group by uuid, line_no having count(*) > 1
