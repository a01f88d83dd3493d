"""Property-based tests that compare the history operators with a commit-by-commit replay."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeflux.operators import history
from tests.helpers import collect_sorted

SCHEMA = "k int, commit_no int, rev int, tombstone boolean"
DELETED = "deleted"

# For each key, map commit numbers to a delete or an upsert's ordering value. Missing commits leave the key unchanged.
HISTORIES = st.lists(
    st.dictionaries(
        st.integers(0, 5), st.sampled_from([DELETED, None, 1, 2, 3]), min_size=1
    ),
    min_size=12,
    max_size=30,
)


def _replay_history(
    versions: list[tuple], ordered: bool, until: int = 5
) -> dict[int, tuple]:
    snapshot = {}
    for key, commit_no, rev, tombstone in sorted(
        versions, key=lambda version: version[1]
    ):
        if commit_no > until:
            break
        if tombstone:
            snapshot.pop(key, None)
        elif (
            not ordered or key not in snapshot or (rev or 0) >= (snapshot[key][1] or 0)
        ):
            snapshot[key] = (commit_no, rev)
    return snapshot


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(events=HISTORIES, ordered=st.booleans(), cut=st.integers(1, 4))
def test_snapshot_retention_and_change_feed_match_replay(frame, events, ordered, cut):
    versions = [
        (key, commit_no, None if event == DELETED else event, event == DELETED)
        for key, commits in enumerate(events)
        for commit_no, event in commits.items()
    ]
    history_df = frame(SCHEMA, *versions)
    order_by = ["rev"] if ordered else []
    expected_snapshot = _replay_history(versions, ordered)
    assert {
        row[0]: row[1:]
        for row in collect_sorted(history.resolve_snapshot(history_df, ["k"], order_by))
    } == expected_snapshot

    for find_expired in (history.beyond_latest_versions, history.superseded_before):
        expired = set(
            collect_sorted(
                find_expired(history_df, ["k"], cut, order_by), "k", "commit_no"
            )
        )
        assert (
            _replay_history(
                [version for version in versions if version[:2] not in expired], ordered
            )
            == expected_snapshot
        )

    consumer_state = {
        key: rev
        for key, (_, rev) in _replay_history(versions, ordered, until=cut).items()
    }
    for change in history.compute_net_changes(
        history_df, ["k"], cut, order_by
    ).collect():
        assert change.old != change.new
        if change.change_type == "delete":
            del consumer_state[change.k]
        else:
            assert (change.k in consumer_state) == (change.change_type == "update")
            consumer_state[change.k] = change.new.rev
    assert consumer_state == {key: rev for key, (_, rev) in expected_snapshot.items()}
