-- Files directly inside the sales inbox holding the most files, whose name ends in .xml.
with m as (
  select f.*, i.folder, i.kind from invoice_files f
  join inbox_folders i on regexp_extract(f.path, '^file:(.*/)[^/]*$', 1) = i.folder
  where f.path like '%.xml'
), top as (
  select folder from m where kind = 'venta' group by folder order by count(*) desc, folder limit 1
)
select path, regexp_extract(path, '([^/]*)$', 1) as file_name, size_bytes, modification_time
from invoice_files, top
where regexp_extract(path, '^file:(.*/)[^/]*$', 1) = top.folder and path like '%.xml'
