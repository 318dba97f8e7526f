-- Invoices whose facts and control rows disagree.
with u as (
  select uuid, line_no, null as ctl, null as lc from fuel_sales
  union all select uuid, line_no, null, null from fuel_purchases
  union all select uuid, null, 1, line_count from xml_control
), g as (
  select uuid, count(distinct line_no) as fact_lines, cast(coalesce(sum(ctl), 0) as bigint) as control_rows,
    max(lc) as control_lines
  from u group by uuid
)
select *, case when control_rows = 0 then 'missing_control' when control_rows > 1 then 'repeated_control'
               when control_lines <> fact_lines then 'count_mismatch' end as issue
from g where control_rows <> 1 or control_lines <> fact_lines
