-- Active station x active product pairs with capacity (NULL as 0).
select st.station_id, pr.product_id, cast(coalesce(st.capacity_litres, 0) as decimal(18,4)) as capacity
from fuel_stations st join fuel_products pr on st.active and pr.active
