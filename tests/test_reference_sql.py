"""Each batch job equals its reference SQL run in DuckDB over the same landed tables."""

import pytest

from compare import diff, duck
from headway.plans import delay_jobs, delay_sql, history_jobs, history_sql, position_jobs, position_sql
from headway.plans import timetable_jobs, timetable_sql

PAIRS = []
for jobs, sqls in [(timetable_jobs, timetable_sql), (position_jobs, position_sql),
                   (delay_jobs, delay_sql), (history_jobs, history_sql)]:
    for const in sorted(dir(sqls)):
        if const.endswith("_SQL"):
            PAIRS.append((const[:-4].lower(), getattr(jobs, const[:-4].lower()), getattr(sqls, const)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    extra, missing = diff(got, want)
    assert not extra and not missing, (name, list(extra)[:3], list(missing)[:3])
