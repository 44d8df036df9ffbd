"""DataFrame -> DataFrame operators of the sync engine, grouped by concern:
``extract`` (source to records), ``changes`` (keys, fingerprints, plan),
``state`` (keyed merges, constraints and outcomes), ``targets`` (tracker
mapping, payloads, lookups, drift), ``delivery`` (requests, sending, replies),
``target_table`` (a tracker kept as a table), ``templates``, ``metrics``,
``audit``, ``users`` and ``skew`` (salted joins for hot keys)."""
