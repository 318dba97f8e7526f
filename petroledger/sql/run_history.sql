-- Runs, failures, warnings, crashed runs and durations per process.
select process, count(*) as runs, count(*) filter (where status = 'error') as errors,
  count(*) filter (where status = 'warning') as warnings, count(*) filter (where status is null) as unfinished,
  avg(cast(seconds as double)) as avg_seconds, max(seconds) as max_seconds, max(started_at) as last_started
from etl_runs group by all
