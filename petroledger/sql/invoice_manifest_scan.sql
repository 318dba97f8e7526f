-- Files directly inside a listed folder whose name ends in .xml, with the folder's kind and station.
select f.path, i.folder, i.kind, i.station_id, f.size_bytes
from invoice_files f
join inbox_folders i on regexp_extract(f.path, '^file:(.*/)[^/]*$', 1) = i.folder
where f.path like '%.xml'
