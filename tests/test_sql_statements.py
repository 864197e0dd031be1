"""Every deterministic job equals its plain-SQL statement, on two table sets.

The small tables exercise the normal shape; the odd tables add nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from fairtally.plans import cluster_jobs, cluster_sql, stream_jobs, stream_sql
from fairtally.testing import compare_job

STREAM = sorted(stream_sql.BY_JOB)
CLUSTER = sorted(cluster_sql.BY_JOB)


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(f"{data_dir}/odd"):
        odd = f"{data_dir}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", STREAM)
def test_stream_job_matches_sql(spark, data_dir, name):
    for base in _folders(data_dir):
        problem = compare_job(getattr(stream_jobs, name)(spark, base), stream_sql.BY_JOB[name], base)
        assert problem == "", f"{base}: {problem}"


@pytest.mark.parametrize("name", CLUSTER)
def test_cluster_job_matches_sql(spark, data_dir, name):
    for base in _folders(data_dir):
        problem = compare_job(getattr(cluster_jobs, name)(spark, base), cluster_sql.BY_JOB[name],
                              base)
        assert problem == "", f"{base}: {problem}"
