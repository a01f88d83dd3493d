from contextlib import ExitStack

from lakeflux.session import session_settings


def test_setting_persists_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    key = "spark.sql.files.openCostInBytes"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session_settings(session, {key: 1}))
        with session_settings(session, {key: 1}):
            outer_stack.close()
            assert session.conf.get(key, None) == "1"
    assert session.conf.get(key, None) is None
