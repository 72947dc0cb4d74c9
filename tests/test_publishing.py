"""Tests that publishing avoids extra sorts and shuffles, since recommendations far outnumber their input rows."""

from offerloom.plans import versions
from tests.support import recorded_plans, session_settings
from tests.test_scale import NO_BROADCAST_CONF


def test_refresh_avoids_version_sort_and_rate_join_shuffle(spark, config):
    with session_settings(spark, NO_BROADCAST_CONF), recorded_plans() as plans:
        versions.all_versions_refresh_job(spark, config)
    publish_plans = set(plans.matching("n_default_prob"))
    assert len(publish_plans) == len(versions.REFRESH_ORDER)
    assert not publish_plans & set(
        plans.matching(r"AS part#|hashpartitioning\(searched#\w+, canonical_course_id")
    )
