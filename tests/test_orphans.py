"""Projects of vanished keys: the pairing against a plain loop, and whole runs."""

import os
import random
import tempfile

import pytest

from syncframe.operators.orphans import hand_over
from syncframe.plans import orphan_job, queries
from syncframe.plans.common import STANDARD
from syncframe.plans.sync_job import SyncJob
from syncframe.sources.tables import read_table
from syncframe.sources.workspace import completed_attempt, read_written, write_attempt
from tests import tracker_double


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="syncframe-test-")


def _greedy(projects, keys):
    """Go through all pairs of a job in order and take those whose sides are both free."""
    pairs = sorted((p[2] is None or p[2] != k[2], p[0], k[0]) for p in projects for k in keys if p[1] == k[1])
    taken, free_p, free_k = set(), {p[0] for p in projects}, {k[0] for k in keys}
    for _, p, k in pairs:
        if p in free_p and k in free_k:
            taken.add((p, k))
            free_p.remove(p)
            free_k.remove(k)
    return taken


@pytest.mark.parametrize("seed", range(4))
def test_pairs_equal_a_plain_loop(spark, scratch, seed):
    rnd = random.Random(seed)
    places = [None, "", "Via A", "Via B", "via a"]

    def job():  # one job holds most rows
        return rnd.choice(["1", "1", "1", "1", "2", "3", ""])

    projects = [(i, job(), rnd.choice(places)) for i in rnd.sample(range(1000), 60)] if seed else []
    keys = [(f"k{i}", job(), rnd.choice(places[1:])) for i in rnd.sample(range(1000), 45)]
    got = hand_over(spark.createDataFrame(projects, "target_id bigint, job string, address string"),
                    spark.createDataFrame(keys, "new_key string, job string, address string"),
                    lambda df: write_attempt(df, f"{scratch}/pairs"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _greedy(projects, keys)


def test_moved_projects_are_not_created_again(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    seed = os.path.join(root, "sync_state.parquet")
    after = orphan_job.settle_orphans(spark, root, f"{scratch}/state", f"{scratch}/settle", tracker_double.send,
                                      state_seed=seed)
    requests = queries.settle_orphans(spark, root).collect()
    moves = {r.target_id: r for r in requests if r.action == "move"}
    assert moves and len(moves) < len(requests)
    replies = read_written(spark, completed_attempt(spark, f"{scratch}/settle/replies/replies"))
    assert replies.count() == len(moves)  # nothing is archived unless asked for

    holders = {}
    for r in after.where("target_id IS NOT NULL").collect():
        holders.setdefault(r.target_id, []).append(r.sync_key)
    assert all(holders[t] == [m.new_key] for t, m in moves.items())
    before = spark.read.parquet(seed)
    assert {r.sync_key for r in before.join(after, "sync_key", "left_anti").collect()} >= {m.old_key for m in moves.values()}

    run = SyncJob(spark, root, f"{scratch}/state", f"{scratch}/sync", STANDARD, state_seed=seed).run()
    assert not {m.new_key for m in moves.values()} & {r.sync_key for r in run.requests.collect()}
    # A restart sends and commits nothing more.
    again = orphan_job.settle_orphans(spark, root, f"{scratch}/state", f"{scratch}/settle", _refuse, state_seed=seed)
    assert again.exceptAll(after).isEmpty()


def _refuse(method, path, body, request_id):
    raise AssertionError("sent again")
