"""Run one sync from the command line (for example under ``spark-submit``).

    python -m syncframe --source /data/exports --state /shared/sync/state \\
        --run /shared/sync/runs/2027-01-08 [--sender mypackage.tracker:send]

Without ``--sender`` the run is a dry run: plan, rejects, operations and requests
are written under ``--run`` and the state is left as it was.  With it, the named
function (``send(method, path, body, request_id) -> (status, content_type, body)``)
delivers the requests and the new state is committed.  Re-running with the same
``--run`` folder resumes the run instead of repeating it.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from syncframe.plans.common import RunParams
from syncframe.plans.sync_job import SyncJob


def _load_sender(spec: str | None):
    """Import ``module:function``; the module is shipped to executors by value, so
    it need not be installed there."""
    if not spec:
        return None
    module_name, _, name = spec.partition(":")
    module = importlib.import_module(module_name)
    cloudpickle.register_pickle_by_value(module)
    return getattr(module, name)


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="syncframe", description=__doc__.split("\n\n")[0])
    ap.add_argument("--source", required=True, help="folder with the source and snapshot tables")
    ap.add_argument("--state", required=True, help="root of the versioned state table")
    ap.add_argument("--run", required=True, help="folder of this run (reuse it to resume)")
    ap.add_argument("--state-seed", help="state table to start from before the first commit")
    ap.add_argument("--sender", help="module:function that sends one request to the tracker")
    ap.add_argument("--company", type=int, default=1)
    ap.add_argument("--schema-id", type=int, default=6, help="tracker schema whose custom-field keys to use")
    ap.add_argument("--as-of", help="time that decides not-started projects (default: now, UTC)")
    ap.add_argument("--run-ts", help="time stamped on state changes (default: now, UTC)")
    ap.add_argument("--parallelism", type=int, default=8, help="concurrent delivery partitions")
    ap.add_argument("--in-flight", type=int, default=1, help="requests in flight per delivery partition")
    ap.add_argument("--retry", action="store_true", help="plan keys again whose last delivery failed")
    ap.add_argument("--no-templates", action="store_true", help="send no standard tasks for new projects")
    args = ap.parse_args(argv)

    now = RunParams.now(company=args.company, schema_id=args.schema_id)
    params = RunParams(as_of=args.as_of or now.as_of, run_ts=args.run_ts or now.run_ts,
                       company=args.company, schema_id=args.schema_id, retry=args.retry,
                       templates=not args.no_templates)
    spark = SparkSession.builder.appName("syncframe").getOrCreate()
    result = SyncJob(spark, args.source, args.state, args.run, params, state_seed=args.state_seed,
                     send=_load_sender(args.sender), parallelism=args.parallelism,
                     in_flight=args.in_flight).run()
    summary = {"requests": result.requests.count(), "rejects": result.rejects.count(),
               "state_version": result.state_version}
    if result.stats is not None:
        summary.update(result.stats.first().asDict())
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
