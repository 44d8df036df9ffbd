"""syncframe: change detection and table synchronisation as Spark DataFrame jobs.

The engine extracts business records from operational tables, fingerprints them,
compares them with the state left by earlier runs and produces the creates and
updates a downstream project tracker needs, together with their JSON payloads,
template tasks, merged state and run statistics.  Every step is a plain
``DataFrame -> DataFrame`` function; ``syncframe.plans`` wires them into jobs.
"""

__version__ = "0.1.0"
