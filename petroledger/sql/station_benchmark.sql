-- Monthly litres, share, rank and price of each station against all others.
with lines as (
    select *, row_number() over (partition by uuid, line_no order by loaded_at desc) as newest from fuel_sales
),
monthly as (
    select station_id, product_id, cast(date_trunc('month', issued_at) as date) as month,
           cast(sum(litres) as decimal(28,4)) as litres, cast(sum(total) as decimal(28,4)) as amount
    from lines where newest = 1 group by all
),
chain as (
    select product_id, month, cast(sum(litres) as double) as litres, cast(sum(amount) as double) as amount from monthly group by all
)
select m.station_id, m.product_id, m.month, m.litres, m.amount,
       cast(m.litres as double) / nullif(c.litres, 0) * 100 as share_pct,
       (select count(*) + 1 from monthly o where o.product_id = m.product_id and o.month = m.month and o.litres > m.litres) as litres_rank,
       cast(m.amount as double) / nullif(cast(m.litres as double), 0) as price,
       c.amount / nullif(c.litres, 0) as chain_price,
       y.litres as litres_year_before
from monthly m
join chain c using (product_id, month)
left join monthly y
  on y.station_id = m.station_id and y.product_id = m.product_id and y.month = cast(m.month - interval 12 month as date)
