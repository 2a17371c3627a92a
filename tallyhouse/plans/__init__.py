"""Jobs that load, build, publish and refresh tables.

Every job takes an input directory and an ``output_dir``, which defaults to a new location in the
session's checkpoint directory. Jobs are idempotent: rerunning one on the same directories produces
the same tables.
"""
