"""Nothing is cut from texts, and no source or database drops out unseen."""

from datetime import datetime

from pyspark.sql import types as T
from fleetlens.plans import backups as backup_plans

TIME = datetime(2024, 3, 5, 12)


def test_job_coverage_knows_the_fleets_jobs(spark, root):
    assert backup_plans.job_coverage(spark, root).filter("status = 'NOT_DEPLOYED'").count() == 5
