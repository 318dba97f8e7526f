-- Last run of each process (latest start, then larger run id).
select process, run_id, started_at, ended_at, status from etl_runs
qualify row_number() over (partition by process order by started_at desc, run_id desc) = 1
