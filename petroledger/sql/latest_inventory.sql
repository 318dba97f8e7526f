-- Newest stored snapshot per station and product.
select station_id, product_id, snapshot_date, closing, fill_pct, status from stock_snapshots
qualify row_number() over (partition by station_id, product_id order by snapshot_date desc) = 1
